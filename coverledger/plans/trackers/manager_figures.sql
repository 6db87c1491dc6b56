-- The manager report with both the incentive and the sum of its rates.
-- uses: team_members, priced_sales
SELECT m.agent_code, m.agent_name, m.team_code, m.title, m.hire_date, m.sd_name,
       coalesce(sum(amount), 0)::bigint AS amount, coalesce(sum(net_revenue), 0)::bigint AS net_revenue,
       coalesce(sum(round(ag_bonus)), 0)::double AS ag_bonus,
       coalesce(sum(today_amount), 0)::bigint AS today_amount, round(coalesce(sum(sm_or), 0))::double AS sm_or,
       count(DISTINCT agent) AS agents, count(DISTINCT new_agent) AS new_agents,
       count(DISTINCT active_agent) AS active_agents, coalesce(sum(sm_io), 0)::double AS sm_io,
       coalesce(sum(sm_io_rate), 0)::double AS summed_rates
FROM team_members m LEFT JOIN (SELECT * FROM priced_sales WHERE is_reported) s ON s.staff_row = m.member_row
GROUP BY ALL
