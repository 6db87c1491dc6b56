-- The size, depth and month's sales of each referrer's downline.
-- uses: referral_paths
WITH sold AS (
    SELECT ltrim(seller_ref, '0') AS seller, sum(amount) AS amount
    FROM policy_ledger
    WHERE paid_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
    GROUP BY ALL
)
SELECT reached AS phone, count(*) FILTER (WHERE steps = 1) AS direct, count(*) AS downline, max(steps) AS levels,
       count(seller) AS active, coalesce(sum(amount), 0)::bigint AS amount
FROM referral_paths p LEFT JOIN sold ON seller = p.phone
WHERE steps > 0
GROUP BY reached
