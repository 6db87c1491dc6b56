-- The expiring policies and the renewal that the daily reports credit to each.
-- uses: renewable_sales
WITH expiring AS (
    SELECT *, min(entry_id) OVER (
        PARTITION BY insured_name, insured_dob, buyer_name, seller_ref, sale_channel, coalesce(provider, ''),
                     product, contract_no, start_date, end_date, amount) AS policy_id
    FROM renewable_sales
    WHERE end_date BETWEEN DATE '2026-03-01' AND DATE '2026-04-30'
), first_pairs AS (
    SELECT e.policy_id, c.entry_id, c.start_date, c.amount, year(c.start_date) - year(e.start_date) AS years_on
    FROM expiring e JOIN renewable_sales c ON c.customer_key = e.customer_key AND c.start_date > e.start_date
    WHERE c.is_marked
    QUALIFY row_number() OVER (
        PARTITION BY e.customer_key, e.sale_channel
        ORDER BY c.start_date, e.start_date, e.contract_no, c.contract_no, e.entry_id, c.entry_id) = 1
)
SELECT e.entry_id, customer_key, end_date, e.amount, p.entry_id AS renewal_entry_id,
       p.start_date AS renewal_start_date, p.amount AS renewed_amount
FROM expiring e LEFT JOIN first_pairs p ON p.policy_id = e.entry_id AND p.years_on = 1
WHERE e.entry_id = e.policy_id
