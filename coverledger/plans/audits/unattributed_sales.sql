-- The sales that match no phone, and why.
-- uses: attribute_sales
WITH by_name AS (
    SELECT upper(agent_name) AS typed, count(*) AS n, min(staff_row) AS first_row FROM roster GROUP BY ALL
), by_code AS (
    SELECT upper(agent_code) AS typed, count(*) AS n, min(staff_row) AS first_row FROM roster GROUP BY ALL
)
SELECT entry_id, paid_date, seller_ref, amount,
       CASE WHEN coalesce(ltrim(seller_ref, '0'), '') = '' THEN 'blank' WHEN by_name.n > 0 THEN 'name'
            WHEN by_code.n > 0 THEN 'code' ELSE 'unknown' END AS reason,
       CASE reason WHEN 'name' THEN by_name.n WHEN 'code' THEN by_code.n ELSE 0 END AS candidates,
       CASE reason WHEN 'name' THEN by_name.first_row WHEN 'code' THEN by_code.first_row END AS staff_row
FROM policy_ledger
LEFT JOIN by_name ON by_name.typed = upper(seller_ref)
LEFT JOIN by_code ON by_code.typed = upper(seller_ref)
WHERE entry_id NOT IN (SELECT entry_id FROM attribute_sales)
