-- Each person with everyone on their chain of referrers, themselves included, and the steps to them.
-- uses: referrers
WITH RECURSIVE walk AS (
    SELECT phone, phone AS reached, referrer_phone AS beyond, 0::bigint AS steps, [phone] AS visited FROM referrers
    UNION ALL
    SELECT w.phone, r.phone, r.referrer_phone, steps + 1, list_append(visited, r.phone)
    FROM walk w JOIN referrers r ON r.phone = w.beyond
    WHERE NOT list_contains(visited, r.phone)
)
SELECT * EXCLUDE (visited) FROM walk
