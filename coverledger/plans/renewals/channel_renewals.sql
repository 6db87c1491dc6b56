-- The looked-up policies that belong to the channel, with deadline and status. Expects a table looked_up.
SELECT entry_id, matched_by, staff_row, seller_ref, insured_name, insured_dob, buyer_name, provider, product,
       sale_channel, contract_no, start_date, end_date, amount, agent_code, agent_name, title, channel,
       team_code, sm_name, sd_code, sd_name, renewal_seller_ref, renewal_buyer_name, renewal_contract_no,
       renewal_product, renewal_channel, renewal_start_date, renewed_amount, month(end_date) AS expiry_month,
       end_date - 3 AS payment_due,
       CASE WHEN renewed_amount > 0 THEN 'renewed' WHEN end_date < DATE '2026-03-16' THEN 'overdue'
            WHEN end_date <= DATE '2026-03-26' THEN 'due_soon' ELSE 'not_due' END AS renewal_status
FROM looked_up
WHERE channel = 'Direct' OR contains(sale_channel, 'DIRECT') OR sale_channel = 'CD' OR sd_name = 'ĐÀO THỬ MẪU'
