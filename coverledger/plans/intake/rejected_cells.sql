-- The filled date and amount cells that cleaning loses or distorts.
-- uses: conform_sales, money_readings, date_texts=sale_date_texts, date_readings
WITH cells AS (
    SELECT book_id, sheet, row_idx,
           unnest(['paid_date', 'start_date', 'end_date', 'insured_dob', 'buyer_dob', 'amount']) AS field,
           unnest([paid_date, start_date, end_date, insured_dob, buyer_dob, amount]) AS raw
    FROM conform_sales
), stripped AS (
    SELECT *, regexp_replace(raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS t FROM cells
)
SELECT book_id, sheet, row_idx, field, raw,
       CASE WHEN field <> 'amount' THEN CASE WHEN d.parsed IS NULL THEN 'bad_date' END
            WHEN m.parsed IS NULL THEN 'bad_amount'
            WHEN m.parsed > 0 AND t[1] IN ('-', '(') THEN 'sign_lost' END AS problem
FROM stripped LEFT JOIN date_readings d USING (raw) LEFT JOIN money_readings m USING (raw)
WHERE t NOT IN ('', 'None', 'nan', 'NaT') AND problem IS NOT NULL
