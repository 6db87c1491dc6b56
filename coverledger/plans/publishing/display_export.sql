-- The sales list as text.
-- uses: exact_sales_detail
SELECT coalesce(COLUMNS(* EXCLUDE (amount, net_revenue, sm_or, sd_or, ag_bonus, sm_io, sd_io))::varchar, ''),
       format('{:,}', round(coalesce(
           COLUMNS(['amount', 'net_revenue', 'sm_or', 'sd_or', 'ag_bonus', 'sm_io', 'sd_io']), 0))::bigint)
FROM exact_sales_detail
