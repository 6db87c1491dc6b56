-- The typed sales of every book.
-- uses: conform_sales, tidied_sales, money_readings, date_texts=sale_date_texts, date_readings
SELECT book_id, sheet, row_idx, (SELECT parsed FROM date_readings WHERE raw = s.paid_date) AS paid_date,
       seller_ref, product, provider, (SELECT parsed FROM money_readings WHERE raw = s.amount) AS amount,
       CASE WHEN moved THEN 'CD' ELSE sale_channel END AS sale_channel, line, contract_no, insured_name,
       (SELECT parsed FROM date_readings WHERE raw = s.insured_dob) AS insured_dob, buyer_name,
       (SELECT parsed FROM date_readings WHERE raw = s.start_date) AS start_date,
       (SELECT parsed FROM date_readings WHERE raw = s.end_date) AS end_date, seq_no, customer_phone,
       (SELECT parsed FROM date_readings WHERE raw = s.buyer_dob) AS buyer_dob, plan, plate,
       coalesce(moved, false) AS reassigned
FROM (
    SELECT *, upper(sale_channel) IN ('HO', 'H.O')
              AND (regexp_matches(upper(seller_ref), 'ĐÀO THỬ MẪU|CD0001')
                   OR ltrim(seller_ref, '0') = '30000000001') AS moved
    FROM tidied_sales
) s
