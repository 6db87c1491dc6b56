-- Sales per payment day and line.
-- uses: net_and_converted_sales
SELECT paid_date, coalesce(line, '') AS line, count(*) AS sales,
       count(*) FILTER (WHERE entered_at::date > paid_date) AS late_sales,
       coalesce(sum(s.amount), 0)::bigint AS amount, coalesce(sum(net_revenue), 0)::bigint AS net_revenue
FROM policy_ledger s JOIN net_and_converted_sales USING (entry_id)
WHERE paid_date IS NOT NULL
GROUP BY ALL
