-- Every seller's figures for every month with sales.
-- uses: priced_sales
SELECT year(paid_date) AS report_year, month(paid_date) AS report_month, staff_row, agent_code, channel,
       count(DISTINCT contract_no) AS contracts, count(DISTINCT paid_date) AS selling_days,
       coalesce(sum(amount), 0)::bigint AS amount, coalesce(sum(net_revenue), 0)::bigint AS net_revenue,
       coalesce(sum(converted_sales), 0)::bigint AS converted_sales, coalesce(sum(ag_bonus), 0)::double AS ag_bonus
FROM priced_sales
WHERE paid_date IS NOT NULL
GROUP BY ALL
