-- Each policy followed through its renewals step by step.
-- uses: policy_renewals
WITH RECURSIVE walk AS (
    SELECT entry_id, 0::bigint AS renewals, entry_id AS last_entry_id, end_date AS last_end_date,
           coalesce(amount, 0) AS chain_amount
    FROM policy_renewals
    UNION ALL
    SELECT w.entry_id, w.renewals + 1, n.entry_id, n.end_date, w.chain_amount + coalesce(n.amount, 0)
    FROM walk w
    JOIN policy_renewals r ON r.entry_id = w.last_entry_id
    JOIN policy_ledger n ON n.entry_id = r.renewal_entry_id
)
SELECT * FROM walk
QUALIFY renewals = max(renewals) OVER (PARTITION BY entry_id)
