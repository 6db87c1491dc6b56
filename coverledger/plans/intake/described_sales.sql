-- Each sale's seller and premium under its contract number, or else under its date, product and insured.
-- uses: conform_sales, clean_sales
SELECT book_id, sheet,
       coalesce(nullif(s.contract_no, ''), concat(s.paid_date, ' | ', s.product, ' | ', s.insured_name)) AS sale,
       coalesce(s.contract_no <> '', false) AS is_numbered,
       upper(nullif(ltrim(s.seller_ref, '0'), '')) AS seller, s.amount
FROM clean_sales s JOIN conform_sales typed USING (book_id, sheet, row_idx)
WHERE coalesce(typed.seller_ref, typed.product, typed.contract_no) IS NOT NULL
