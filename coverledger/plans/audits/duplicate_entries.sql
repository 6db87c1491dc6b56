-- The contract numbers that stand on several rows.
WITH versions AS (
    SELECT * EXCLUDE (entry_id, entered_at, seq_no), count(*) AS copies, min(entry_id) AS first_id
    FROM policy_ledger
    WHERE contract_no <> ''
    GROUP BY ALL
), descriptions AS (
    SELECT contract_no, count(*) AS described
    FROM (SELECT DISTINCT * EXCLUDE (amount, copies, first_id) FROM versions)
    GROUP BY ALL
)
SELECT contract_no, sum(copies)::bigint AS entries, count(*) AS versions,
       CASE WHEN count(*) = 1 THEN 'repeated' WHEN described = 1 THEN 'split' ELSE 'shared' END AS kind,
       min(first_id) AS first_entry_id, coalesce(sum(v.amount * copies), 0)::bigint AS amount,
       coalesce(sum(v.amount * copies) - sum(v.amount), 0)::bigint AS excess_amount
FROM versions v JOIN descriptions USING (contract_no)
GROUP BY contract_no, described
HAVING sum(copies) > 1
