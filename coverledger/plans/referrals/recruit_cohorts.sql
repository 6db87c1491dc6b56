-- How many of each month's new agents sell in each of their first twelve months.
WITH recruits AS (
    SELECT ltrim(phone, '0') AS recruit, date_trunc('month', hire_date)::date AS hire_month,
           coalesce(ltrim(referrer_phone, '0') <> '', false) AS referred
    FROM roster
    WHERE title = 'AG' AND ltrim(phone, '0') <> ''
    QUALIFY row_number() OVER (PARTITION BY ltrim(phone, '0') ORDER BY staff_row) = 1
), months AS (
    SELECT *, (hire_month + to_months(months_since::integer))::date AS observed
    FROM (SELECT *, unnest(range(12)) AS months_since FROM recruits)
)
SELECT hire_month, referred, months_since, count(DISTINCT recruit) AS recruits,
       count(DISTINCT recruit) FILTER (WHERE entry_id IS NOT NULL) AS active,
       coalesce(sum(amount), 0)::bigint AS amount
FROM months
LEFT JOIN policy_ledger ON ltrim(seller_ref, '0') = recruit AND date_trunc('month', paid_date)::date = observed
WHERE hire_month >= DATE '2023-03-01' AND observed <= DATE '2026-03-01'
GROUP BY ALL
