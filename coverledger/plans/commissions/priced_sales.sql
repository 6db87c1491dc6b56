-- Each sale per matching roster row and rate, with all their fields and exact commissions.
-- uses: attribute_sales, effective_rates, net_and_converted_sales
SELECT s.*, r.*, rate_row, sm_io_rate, net_revenue, converted_sales,
       CASE WHEN s.paid_date = DATE '2026-03-16' THEN s.amount END AS today_amount,
       r.channel = 'Direct' AND s.paid_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31' AS is_reported,
       net_revenue::decimal(29, 0) * bonus_rate AS ag_bonus,
       net_revenue::decimal(29, 0) * sm_or_rate AS sm_or, net_revenue::decimal(29, 0) * sd_or_rate AS sd_or,
       net_revenue::decimal(29, 0) * sm_io_rate AS sm_io, net_revenue::decimal(29, 0) * sd_io_rate AS sd_io
FROM (SELECT entry_id, staff_row FROM attribute_sales) a
JOIN policy_ledger s ON s.entry_id = a.entry_id
JOIN roster r ON r.staff_row = a.staff_row
JOIN effective_rates e ON e.entry_id = a.entry_id
JOIN net_and_converted_sales n ON n.entry_id = a.entry_id
