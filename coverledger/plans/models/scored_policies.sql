-- The policies that get a chance of renewal, with what became of them.
-- uses: policy_renewals
SELECT entry_id, end_date < DATE '2026-01-01' AS is_test, renewed
FROM policy_renewals
WHERE end_date BETWEEN DATE '2025-07-01' AND DATE '2026-04-30'
