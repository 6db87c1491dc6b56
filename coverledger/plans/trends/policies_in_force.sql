-- Policies, customers and premium in force at each month's end.
-- uses: keyed_sales
SELECT month_end, coalesce(line, '') AS line, count(*) AS policies, count(DISTINCT customer_key) AS customers,
       coalesce(sum(amount), 0)::bigint AS amount,
       count(*) FILTER (WHERE end_date < last_day(month_end + 1)) AS expiring
FROM (SELECT last_day(unnest(range(DATE '2023-03-01', DATE '2026-03-01', INTERVAL 1 MONTH))) AS month_end)
JOIN keyed_sales ON month_end BETWEEN start_date AND end_date
GROUP BY ALL
