-- The month's contracts as the regional report prices them.
-- uses: priced_contracts
SELECT * REPLACE (ag_bonus::double AS ag_bonus, sm_or::double AS sm_or, sd_or::double AS sd_or,
                  sm_io::double AS sm_io, sd_io::double AS sd_io)
FROM priced_contracts
