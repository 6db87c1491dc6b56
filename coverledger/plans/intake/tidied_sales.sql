-- The sales with their text fields tidied. Expects the table conform_sales.
SELECT book_id, sheet, row_idx, line, amount, paid_date, start_date, end_date, insured_dob, buyer_dob,
       regexp_replace(regexp_replace(regexp_replace(
           COLUMNS(['seller_ref', 'product', 'provider', 'sale_channel', 'insured_name', 'buyer_name', 'seq_no',
                    'customer_phone', 'plan', 'plate']),
           '[\t\r\n]+', ' ', 'g'), '[\pZ\t-\r\x85]{2,}', ' ', 'g'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
       trim(regexp_replace(
           translate(nfc_normalize(contract_no), chr(8211) || chr(8212) || chr(8722) || chr(8260), '---/'),
           '[\pZ\t-\r\x85]+', ' ', 'g'), ' ') AS contract_no
FROM conform_sales
