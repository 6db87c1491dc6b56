-- All positive premiums per year, line and insurer, in ascending order.
SELECT year(paid_date) AS paid_year, coalesce(line, '') AS line,
       coalesce(upper(trim(provider, ' ')), '') AS provider, list(amount ORDER BY amount) AS amounts
FROM policy_ledger
WHERE paid_date IS NOT NULL AND amount > 0
GROUP BY ALL
