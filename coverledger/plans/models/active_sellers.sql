-- The sellers who get a risk of dormancy, with what became of them.
-- uses: sales_of_known_sellers
SELECT phone, count(*) FILTER (WHERE paid_date BETWEEN DATE '2025-06-01' AND DATE '2025-11-30') AS recent_sales,
       count(*) FILTER (WHERE paid_date BETWEEN DATE '2025-12-01' AND DATE '2026-02-28') = 0 AS dormant
FROM sales_of_known_sellers
GROUP BY phone
HAVING recent_sales > 0
