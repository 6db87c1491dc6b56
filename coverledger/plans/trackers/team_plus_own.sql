-- Each manager's team production together with their own sales.
-- uses: manager_credits
SELECT staff_row, agent_code, agent_name, team_code, sd_name,
       coalesce(sum(COLUMNS(['amount', 'net_revenue', 'converted_sales', 'today_amount'])), 0)::bigint,
       coalesce(sum(COLUMNS(['ag_bonus', 'sm_or', 'sd_or', 'sm_io', 'sd_io'])), 0)::double
FROM manager_credits
GROUP BY ALL
