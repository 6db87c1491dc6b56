-- What each director sold, and what is still open for renewal.
-- uses: sales_detail, renewal_detail
WITH sold AS (
    SELECT upper(sd_name) AS sd_name, count(*) AS sales, sum(amount) AS amount FROM sales_detail GROUP BY ALL
), expiring AS (
    SELECT upper(sd_name) AS sd_name,
           count(*) FILTER (WHERE renewal_status IN ('overdue', 'due_soon')) AS open_policies,
           sum(amount) FILTER (WHERE renewal_status IN ('overdue', 'due_soon')) AS open_premium
    FROM renewal_detail
    GROUP BY ALL
)
SELECT sd_name, coalesce(COLUMNS(* EXCLUDE sd_name), 0)::bigint
FROM sold FULL JOIN expiring USING (sd_name)
WHERE sd_name IS NOT NULL
