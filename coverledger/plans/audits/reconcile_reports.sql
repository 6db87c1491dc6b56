-- Per director, the steps from credited sales to the totals of two reports.
-- uses: attribute_sales, priced_sales, exact_sales_detail
WITH amounts AS (
    SELECT sd_name, amount AS attributed FROM attribute_sales
    WHERE channel = 'Direct' AND paid_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
    UNION ALL BY NAME
    SELECT sd_name, amount AS tracked FROM priced_sales WHERE is_reported
    UNION ALL BY NAME
    SELECT sd_name, amount AS listed FROM exact_sales_detail
)
SELECT sd_name, attributed AS attributed_amount, tracked - attributed AS added_by_rates,
       tracked AS tracker_amount, tracked - listed AS dropped_as_repeats, listed AS detail_amount
FROM (
    SELECT coalesce(sd_name, '') AS sd_name, coalesce(sum(COLUMNS(* EXCLUDE sd_name)), 0)::bigint
    FROM amounts
    GROUP BY ALL
)
