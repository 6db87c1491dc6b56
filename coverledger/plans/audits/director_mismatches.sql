-- Team members who name another regional director than their manager does.
-- uses: attribute_sales
SELECT p.staff_row, p.agent_code, p.team_code, p.sm_name, p.sd_name, m.sd_name AS manager_sd_name,
       (SELECT coalesce(sum(amount), 0)::bigint FROM attribute_sales a
        WHERE a.staff_row = p.staff_row AND a.channel = 'Direct'
          AND paid_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31') AS amount
FROM roster p
JOIN roster m ON trim(p.team_code, ' ') = trim(m.team_code, ' ') AND trim(p.sm_name, ' ') = trim(m.agent_name, ' ')
WHERE m.channel = 'Direct' AND contains(upper(m.title), 'SM')
QUALIFY m.staff_row = min(m.staff_row) OVER (PARTITION BY p.staff_row)
    AND upper(p.sd_name) IS DISTINCT FROM upper(m.sd_name)
