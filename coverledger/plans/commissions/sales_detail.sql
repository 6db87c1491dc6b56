-- The channel's distinct sales of the month.
-- uses: exact_sales_detail
SELECT * REPLACE (sm_or::double AS sm_or, sd_or::double AS sd_or, ag_bonus::double AS ag_bonus,
                  sm_io::double AS sm_io, sd_io::double AS sd_io)
FROM exact_sales_detail
