-- The month's totals of each of the channel's sellers.
-- uses: priced_sales
SELECT staff_row, agent_code, count(*) AS sales,
       coalesce(sum(COLUMNS(['amount', 'net_revenue', 'converted_sales', 'today_amount'])), 0)::bigint,
       coalesce(sum(ag_bonus), 0)::double AS ag_bonus
FROM priced_sales
WHERE is_reported
GROUP BY ALL
