-- The ledger with each sale's folded name and customer key.
SELECT *, strip_accents(lower(replace(insured_name, ' ', ''))) AS folded_name,
       nullif(concat(strftime(insured_dob, '%Y%m%d'), folded_name), '') AS customer_key
FROM policy_ledger
