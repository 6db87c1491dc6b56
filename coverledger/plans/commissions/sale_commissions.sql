-- Every credited sale of the history with its five commissions.
-- uses: priced_sales
SELECT entry_id, staff_row, rate_row, paid_date, channel, amount, net_revenue, converted_sales,
       ag_bonus::double AS ag_bonus, sm_or::double AS sm_or, sd_or::double AS sd_or,
       sm_io::double AS sm_io, sd_io::double AS sd_io
FROM priced_sales
