-- The totals of the eight reports over the cleaned inputs, and the sizes of those inputs.
-- uses: policy_ledger=cleaned_ledger, roster=cleaned_roster, report_bundle
SELECT * FROM report_bundle
UNION ALL SELECT 'inputs', 'sales', count(*), NULL FROM policy_ledger
UNION ALL SELECT 'inputs', 'reassigned', count(*), NULL FROM policy_ledger WHERE reassigned
UNION ALL SELECT 'inputs', 'roster', count(*), NULL FROM roster
UNION ALL SELECT 'inputs', 'rates', count(*), NULL FROM rate_card
