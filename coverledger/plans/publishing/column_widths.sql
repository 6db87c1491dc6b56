-- The text lengths and display width of each text column of the renewal list.
-- uses: renewal_detail
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY list_position(['due_soon', 'overdue', 'not_due', 'renewed'], renewal_status),
                                       end_date, entry_id, staff_row) AS position,
           * EXCLUDE (entry_id, staff_row, insured_dob, start_date, end_date, amount, renewal_start_date,
                      renewed_amount, expiry_month, payment_due)
    FROM renewal_detail
    UNION ALL BY NAME
    SELECT 0 AS position
), cells AS (
    SELECT column_name, len(cell) AS size, count(cell) OVER (PARTITION BY column_name ORDER BY position) AS place
    FROM numbered UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE position)))
)
SELECT column_name, count(size) AS filled, coalesce(max(size), 0) AS longest,
       coalesce(max(size) FILTER (WHERE place <= 50), 0) AS sampled,
       least(greatest(sampled + 4, len(column_name) + 4, 12), 40) AS width
FROM cells
GROUP BY column_name
