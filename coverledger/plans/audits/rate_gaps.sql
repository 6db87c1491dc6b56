-- The runs of days on which a listed product has no rate, with the sales paid on them.
WITH card AS (
    SELECT upper(trim(provider, ' ')) AS provider, upper(product) AS product, valid_from, valid_to
    FROM rate_card r
    WHERE r.provider IS NOT NULL AND r.product IS NOT NULL
), bare_days AS (
    SELECT *, day - (row_number() OVER (PARTITION BY provider, product ORDER BY day))::integer AS run
    FROM (
        SELECT *, unnest(range(DATE '2023-03-01', DATE '2026-05-01', INTERVAL 1 DAY))::date AS day
        FROM (SELECT DISTINCT provider, product FROM card)
    ) d
    WHERE NOT EXISTS (
        SELECT 1 FROM card c
        WHERE c.provider = d.provider AND c.product = d.product AND day BETWEEN valid_from AND valid_to
    )
)
SELECT d.provider, d.product, min(day) AS gap_from, max(day) AS gap_to, count(entry_id) AS sales,
       coalesce(sum(amount), 0)::bigint AS amount
FROM bare_days d
LEFT JOIN policy_ledger s
  ON upper(trim(s.provider, ' ')) = d.provider AND upper(s.product) = d.product AND paid_date = day
GROUP BY d.provider, d.product, run
