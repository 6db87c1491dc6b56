-- Renewal rates per past expiry month and line.
-- uses: policy_renewals
WITH months AS (
    SELECT date_trunc('month', end_date)::date AS expiry_month, line, count(*) AS policies,
           count(*) FILTER (WHERE renewed) AS renewed_policies, coalesce(sum(amount), 0)::bigint AS premium_due,
           coalesce(sum(renewed_amount), 0)::bigint AS premium_renewed, renewed_policies / policies AS count_ratio,
           CASE WHEN premium_due > 0 THEN premium_renewed / premium_due ELSE 0 END AS premium_ratio
    FROM policy_renewals
    WHERE end_date < DATE '2026-03-01'
    GROUP BY expiry_month, line
)
SELECT m.*, y.premium_ratio AS year_ago_ratio
FROM months m LEFT JOIN months y ON y.line = m.line AND y.expiry_month + INTERVAL 12 MONTH = m.expiry_month
