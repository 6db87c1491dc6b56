-- The customers whose last policy ended within the past year.
-- uses: renewable_sales
SELECT customer_key, entry_id AS last_entry_id, end_date AS last_end_date, seller_ref AS last_seller_ref,
       DATE '2026-03-16' - end_date AS days_lapsed, count(*) OVER customer AS policies,
       coalesce(sum(amount) OVER customer, 0)::bigint AS lifetime_amount
FROM renewable_sales
WHERE end_date IS NOT NULL AND customer_key IS NOT NULL
WINDOW customer AS (PARTITION BY customer_key)
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY end_date DESC, entry_id DESC) = 1
    AND end_date BETWEEN DATE '2025-03-16' AND DATE '2026-03-15'
