-- Per month and line, what was entered in time and what after the month closed.
SELECT month, line, count(*) AS sales, count(*) FILTER (WHERE is_late) AS late_sales,
       coalesce(sum(amount) FILTER (WHERE NOT is_late), 0)::bigint AS closed_amount,
       coalesce(sum(amount) FILTER (WHERE is_late), 0)::bigint AS late_amount,
       CASE WHEN sum(amount) > 0 THEN late_amount / sum(amount) END AS late_share,
       max(delay) FILTER (WHERE is_late) AS longest_delay
FROM (
    SELECT date_trunc('month', paid_date)::date AS month, coalesce(line, '') AS line, amount,
           entered_at::date - paid_date AS delay, coalesce(entered_at >= month + INTERVAL 1 MONTH, false) AS is_late
    FROM policy_ledger
    WHERE paid_date IS NOT NULL
)
GROUP BY month, line
