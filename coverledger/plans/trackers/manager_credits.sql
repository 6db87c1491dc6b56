-- Each manager row of the channel with every contract of its team's non-managers and of its own.
-- uses: priced_contracts
SELECT m.staff_row, m.agent_code, m.agent_name, m.team_code, m.sd_name, amount, net_revenue, converted_sales,
       today_amount, ag_bonus, sm_or, sd_or, sm_io, sd_io
FROM (SELECT * FROM roster WHERE channel = 'Direct' AND contains(upper(title), 'SM')) m
LEFT JOIN priced_contracts c
  ON (trim(c.team_code, ' ') = trim(m.team_code, ' ') AND NOT regexp_matches(upper(c.title), 'SM|SD'))
  OR (trim(c.agent_code, ' ') = trim(m.agent_code, ' ') AND contains(upper(c.title), 'SM'))
