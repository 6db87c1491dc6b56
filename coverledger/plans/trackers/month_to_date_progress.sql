-- Each director's sales per day up to the run date, against the year before.
-- uses: attribute_sales
WITH sold AS (
    SELECT upper(sd_name) AS sd_name, year(paid_date) AS paid_year, day(paid_date) AS paid_day, amount,
           unnest(range(1, 17)) AS shown
    FROM attribute_sales
    WHERE channel = 'Direct' AND sd_name IS NOT NULL
      AND year(paid_date) IN (2025, 2026) AND month(paid_date) = 3 AND day(paid_date) <= 16
)
SELECT sd_name, make_date(2026, 3, shown) AS day,
       coalesce(sum(amount) FILTER (WHERE paid_year = 2026 AND paid_day = shown), 0)::bigint AS amount,
       coalesce(sum(amount) FILTER (WHERE paid_year = 2026 AND paid_day <= shown), 0)::bigint AS month_to_date,
       coalesce(sum(amount) FILTER (WHERE paid_year = 2025 AND paid_day <= shown), 0)::bigint AS year_ago_to_date
FROM sold
GROUP BY sd_name, shown
