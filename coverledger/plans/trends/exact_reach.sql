-- The exact numbers of sales, customers and sellers per period and insurer.
-- uses: keyed_sales
SELECT period, coalesce(upper(trim(provider, ' ')), '') AS provider, count(*) AS sales,
       count(DISTINCT customer_key) AS customers,
       count(DISTINCT nullif(upper(ltrim(seller_ref, '0')), '')) AS sellers
FROM (SELECT *, unnest([strftime(paid_date, '%Y-%m'), strftime(paid_date, '%Y'), 'all']) AS period FROM keyed_sales)
WHERE paid_date IS NOT NULL
GROUP BY ALL
