-- Unrenewed policies with the unmarked purchase that starts nearest to their end.
-- uses: renewable_sales, policy_renewals
SELECT p.entry_id, s.entry_id AS successor_entry_id, s.sale_channel AS successor_channel,
       s.amount AS successor_amount, s.start_date - p.end_date AS days_apart
FROM renewable_sales p
JOIN renewable_sales s ON s.customer_key = p.customer_key AND s.line = p.line AND s.start_date > p.start_date
WHERE NOT s.is_marked AND abs(s.start_date - p.end_date) <= 45
  AND p.entry_id IN (SELECT entry_id FROM policy_renewals WHERE renewal_entry_id IS NULL)
QUALIFY row_number() OVER (PARTITION BY p.entry_id ORDER BY abs(s.start_date - p.end_date), s.entry_id) = 1
