-- The month's contracts with exact commissions, at override and incentive rates of four places.
-- uses: policy_ledger=summed_contracts, effective_rates, net_and_converted_sales
SELECT c.* EXCLUDE (entry_id, amount), rate_row, c.amount, net_revenue, converted_sales,
       CASE WHEN paid_date = DATE '2026-03-16' THEN c.amount END AS today_amount,
       net_revenue::decimal(29, 0) * bonus_rate AS ag_bonus,
       net_revenue::decimal(29, 0) * round(sm_or_rate, 4) AS sm_or,
       net_revenue::decimal(29, 0) * round(sd_or_rate, 4) AS sd_or,
       net_revenue::decimal(29, 0) * round(sm_io_rate, 4) AS sm_io,
       net_revenue::decimal(29, 0) * round(sd_io_rate, 4) AS sd_io
FROM policy_ledger c JOIN effective_rates USING (entry_id) JOIN net_and_converted_sales USING (entry_id)
