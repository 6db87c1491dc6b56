-- Every policy with its own next-year renewal.
-- uses: renewable_sales
SELECT p.entry_id, p.line, p.end_date, p.amount, c.entry_id AS renewal_entry_id, c.amount AS renewed_amount,
       c.start_date - p.end_date - 1 AS gap_days, coalesce(c.amount > 0, false) AS renewed
FROM renewable_sales p
LEFT JOIN (SELECT * FROM renewable_sales WHERE is_marked) c
  ON c.customer_key = p.customer_key AND year(c.start_date) = year(p.start_date) + 1
WHERE p.start_date IS NOT NULL AND p.end_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.entry_id ORDER BY c.start_date, c.entry_id) = 1
