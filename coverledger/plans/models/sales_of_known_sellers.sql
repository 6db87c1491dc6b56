-- Each sale whose seller has a phone in the roster, once.
SELECT ltrim(seller_ref, '0') AS phone, paid_date, line
FROM policy_ledger
WHERE ltrim(seller_ref, '0') IN (SELECT nullif(ltrim(r.phone, '0'), '') FROM roster r)
