-- The expiring policies with their own fields and those of their renewals.
-- uses: first_renewals
SELECT f.entry_id, upper(nullif(ltrim(p.seller_ref, '0'), '')) AS seller_key,
       upper(ltrim(p.seller_ref, '0')) AS seller_ref, upper(p.insured_name) AS insured_name, p.insured_dob,
       upper(p.buyer_name) AS buyer_name, coalesce(p.provider, '') AS provider, p.product, p.sale_channel,
       p.contract_no, p.start_date, p.end_date, p.amount, n.seller_ref AS renewal_seller_ref,
       n.buyer_name AS renewal_buyer_name, n.contract_no AS renewal_contract_no, n.product AS renewal_product,
       n.sale_channel AS renewal_channel, renewal_start_date, renewed_amount
FROM first_renewals f
JOIN policy_ledger p ON p.entry_id = f.entry_id
LEFT JOIN policy_ledger n ON n.entry_id = f.renewal_entry_id
