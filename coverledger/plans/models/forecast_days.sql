-- The lines and days that get a forecast, with last month's daily mean and the sales so far.
SELECT line, day,
       count(*) FILTER (WHERE paid_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28') / 28 AS baseline,
       CASE WHEN day <= DATE '2026-03-16' THEN count(*) FILTER (WHERE paid_date = day) END AS actual
FROM (SELECT line, paid_date, DATE '2026-03-01' + unnest(range(31))::integer AS day FROM policy_ledger)
WHERE line IS NOT NULL
GROUP BY line, day
HAVING bool_or(paid_date BETWEEN DATE '2023-03-01' AND DATE '2026-02-28')
