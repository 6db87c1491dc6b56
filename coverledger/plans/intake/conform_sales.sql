-- The data rows of every usable sales tab under common field names, as text.
-- uses: newest_sheet_rows, field_positions, detect_header
WITH usable AS (
    SELECT book_id, sheet, line, map(list(field), list(col_idx + 1)) AS place
    FROM field_positions
    GROUP BY book_id, sheet, line
    HAVING NOT bool_or(is_strict AND col_idx IS NULL)
), data_rows AS (
    SELECT book_id, sheet, row_idx, line, place, [nullif(c, '') FOR c IN cells] AS cell
    FROM newest_sheet_rows
    JOIN usable USING (book_id, sheet)
    LEFT JOIN detect_header USING (book_id, sheet)
    WHERE row_idx > coalesce(header_idx, 0) AND (line <> 'BHXM' OR cells[1] <> '')
)
SELECT book_id, sheet, row_idx,
       cell[place['paid_date']] AS paid_date, cell[place['seller_ref']] AS seller_ref,
       cell[place['product']] AS product, cell[place['provider']] AS provider,
       cell[place['amount']] AS amount, cell[place['sale_channel']] AS sale_channel, line,
       cell[place['contract_no']] AS contract_no, cell[place['insured_name']] AS insured_name,
       cell[place['insured_dob']] AS insured_dob, cell[place['buyer_name']] AS buyer_name,
       cell[place['start_date']] AS start_date, cell[place['end_date']] AS end_date,
       cell[place['seq_no']] AS seq_no, cell[place['customer_phone']] AS customer_phone,
       cell[place['buyer_dob']] AS buyer_dob, cell[place['plan']] AS plan, cell[place['plate']] AS plate
FROM data_rows
