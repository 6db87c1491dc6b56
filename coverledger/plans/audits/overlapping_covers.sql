-- Policies that start while another for the same subject and product is running.
-- uses: keyed_sales
WITH covers AS (
    SELECT entry_id,
           coalesce(nullif(upper(regexp_replace(plate, '[^\p{L}\p{N}]', '', 'g')), ''),
                    insured_dob || ' ' || nullif(folded_name, '')) AS subject,
           upper(product) AS product, contract_no, start_date, end_date, amount
    FROM keyed_sales
    WHERE start_date <= end_date
)
SELECT p.*, e.entry_id AS earlier_entry_id, least(p.end_date, e.end_date) - p.start_date + 1 AS overlap_days,
       CASE WHEN nullif(p.contract_no, '') = e.contract_no THEN 'same_contract'
            WHEN p.end_date > e.end_date AND overlap_days <= 30 THEN 'early_renewal' ELSE 'double_cover' END AS kind
FROM covers p JOIN covers e
  ON e.subject = p.subject AND e.product = p.product AND p.start_date BETWEEN e.start_date AND e.end_date
WHERE (e.start_date, p.end_date, e.entry_id) < (p.start_date, e.end_date, p.entry_id)
QUALIFY row_number() OVER (PARTITION BY p.entry_id ORDER BY e.end_date DESC, e.entry_id) = 1
