-- Every sale's premium text with the amount that it stands for.
-- uses: conform_sales, money_readings
SELECT book_id, sheet, row_idx, s.amount AS raw, parsed AS amount
FROM conform_sales s LEFT JOIN money_readings m ON s.amount = m.raw
