-- The status of every expiring policy.
-- uses: policy_renewals
SELECT entry_id, end_date, end_date - 3 AS payment_due, renewal_entry_id, renewed_amount,
       CASE WHEN renewed THEN 'renewed' WHEN end_date < DATE '2026-03-16' THEN 'overdue'
            WHEN end_date <= DATE '2026-03-26' THEN 'due_soon' ELSE 'not_due' END AS renewal_status
FROM policy_renewals
WHERE end_date BETWEEN DATE '2026-03-01' AND DATE '2026-04-30'
