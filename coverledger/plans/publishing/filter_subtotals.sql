-- The totals of the sales list for every filter on director, manager and product.
-- uses: exact_sales_detail
SELECT grouping(sd_name) = 0 AS by_sd, grouping(sm_name) = 0 AS by_sm, grouping(product) = 0 AS by_product,
       sd_name, sm_name, product, count(*) AS sales, coalesce(sum(amount), 0)::bigint AS amount,
       coalesce(sum(net_revenue), 0)::bigint AS net_revenue, coalesce(sum(ag_bonus), 0)::double AS ag_bonus,
       coalesce(sum(COLUMNS(['sm_or', 'sd_or', 'sm_io', 'sd_io'])), 0)::double
FROM exact_sales_detail
GROUP BY CUBE (sd_name, sm_name, product)
HAVING count(*) > 0
