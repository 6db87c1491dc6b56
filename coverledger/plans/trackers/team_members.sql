-- Each manager row of the channel with each of its members, and the headcounts the member is part of.
-- uses: attribute_sales
SELECT m.agent_code, m.agent_name, m.team_code, m.title, m.hire_date, m.sd_name, p.staff_row AS member_row,
       CASE WHEN p.title = 'AG' AND p.status IN ('A', 'P') THEN p.agent_code END AS agent,
       CASE WHEN p.hire_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31' THEN agent END AS new_agent,
       CASE WHEN p.channel = 'Direct' AND NOT regexp_matches(p.title, 'SM|SD') AND p.staff_row IN (
           SELECT staff_row FROM attribute_sales WHERE paid_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
       ) THEN p.agent_code END AS active_agent
FROM roster m
JOIN roster p ON trim(p.team_code, ' ') = trim(m.team_code, ' ') AND trim(p.sm_name, ' ') = trim(m.agent_name, ' ')
WHERE m.channel = 'Direct' AND contains(upper(m.title), 'SM')
