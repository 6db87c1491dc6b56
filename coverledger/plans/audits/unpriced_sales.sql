-- The sales without a rate in force, per insurer, product and reason.
-- uses: effective_rates
SELECT coalesce(upper(trim(provider, ' ')), '') AS provider, coalesce(upper(product), '') AS product,
       CASE WHEN paid_date IS NULL OR provider IS NULL OR product IS NULL THEN 'missing_field'
            WHEN listed_provider IS NULL THEN 'unknown_pair' ELSE 'outside_dates' END AS reason,
       count(*) AS sales, coalesce(sum(amount), 0)::bigint AS amount, min(paid_date) AS first_paid,
       max(paid_date) AS last_paid
FROM policy_ledger
JOIN effective_rates USING (entry_id)
LEFT JOIN (
    SELECT DISTINCT upper(trim(provider, ' ')) AS listed_provider, upper(product) AS listed_product FROM rate_card
) ON listed_provider = upper(trim(provider, ' ')) AND listed_product = upper(product)
WHERE rate_row IS NULL
GROUP BY ALL
