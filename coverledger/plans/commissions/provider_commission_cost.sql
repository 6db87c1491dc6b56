-- Revenue, tax and commissions per month, insurer and line.
-- uses: priced_sales
SELECT month, provider, line, sales, unpriced, amount, net_revenue, amount - net_revenue AS tax, commission,
       CASE WHEN net_revenue > 0 THEN commission / net_revenue END AS cost_ratio
FROM (
    SELECT date_trunc('month', paid_date)::date AS month, coalesce(upper(trim(provider, ' ')), '') AS provider,
           coalesce(line, '') AS line, count(*) AS sales, count(*) - count(rate_row) AS unpriced,
           coalesce(sum(amount), 0)::bigint AS amount, coalesce(sum(net_revenue), 0)::bigint AS net_revenue,
           coalesce(sum(list_sum([ag_bonus, sm_or, sd_or, sm_io, sd_io])), 0)::double AS commission
    FROM priced_sales
    WHERE paid_date IS NOT NULL
    GROUP BY ALL
)
