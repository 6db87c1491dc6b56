-- The channel's distinct sales of the month, with exact commissions.
-- uses: priced_sales
SELECT DISTINCT agent_code, agent_name, title, channel, paid_date, product, provider, line,
       upper(insured_name) AS insured_name, upper(buyer_name) AS buyer_name, contract_no, sm_name, sd_name,
       hire_date, amount, net_revenue, sm_or, sd_or, round(ag_bonus) AS ag_bonus, sm_io, sd_io
FROM priced_sales
WHERE is_reported
