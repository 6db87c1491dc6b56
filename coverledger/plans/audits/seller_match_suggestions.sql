-- The roster phones within one digit of each unmatched number.
-- uses: attribute_sales
WITH mistyped AS (
    SELECT replace(ltrim(seller_ref, '0'), ' ', '') AS typed, count(*) AS sales,
           coalesce(sum(amount), 0)::bigint AS amount
    FROM policy_ledger
    WHERE entry_id NOT IN (SELECT entry_id FROM attribute_sales) AND regexp_full_match(typed, '[0-9]+')
    GROUP BY ALL
), compared AS (
    SELECT *, len([i FOR i IN range(1, len(typed) + 1) IF typed[i] <> phone[i]]) AS differing
    FROM mistyped JOIN (SELECT DISTINCT ltrim(phone, '0') AS phone FROM roster) ON len(phone) = len(typed)
)
SELECT typed, first(phone ORDER BY differing, phone) AS suggested_phone, min(differing) AS differences,
       count(*) AS candidates, sales, amount
FROM compared
WHERE differing <= 1
GROUP BY ALL
