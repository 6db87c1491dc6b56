-- Each roster row with each of its problems.
WITH staff AS (
    SELECT staff_row, agent_code, nullif(trim(agent_code, ' '), '') AS code,
           nullif(trim(agent_name, ' '), '') AS name, nullif(trim(team_code, ' '), '') AS team,
           nullif(trim(sm_name, ' '), '') AS manager, nullif(ltrim(phone, '0'), '') AS phone,
           nullif(ltrim(referrer_phone, '0'), '') AS referrer, contains(upper(title), 'SM') AS manages
    FROM roster
)
SELECT staff_row, 'repeated_code' AS problem, agent_code FROM staff s
WHERE EXISTS (SELECT 1 FROM staff o WHERE o.code = s.code AND o.staff_row <> s.staff_row)
UNION ALL
SELECT staff_row, 'repeated_phone', agent_code FROM staff s
WHERE EXISTS (SELECT 1 FROM staff o WHERE o.phone = s.phone AND o.staff_row <> s.staff_row)
UNION ALL
SELECT staff_row, 'namesake', agent_code FROM staff s
WHERE EXISTS (SELECT 1 FROM staff o WHERE upper(o.name) = upper(s.name) AND o.code <> s.code)
UNION ALL
SELECT staff_row, 'shared_team', agent_code FROM staff s
WHERE manages AND EXISTS (SELECT 1 FROM staff o WHERE o.manages AND o.team = s.team AND o.staff_row <> s.staff_row)
UNION ALL
SELECT staff_row, 'no_phone', agent_code FROM staff WHERE phone IS NULL
UNION ALL
SELECT staff_row, 'unknown_manager', agent_code FROM staff s
WHERE manager IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staff o WHERE o.manages AND o.name = s.manager AND o.team = s.team)
UNION ALL
SELECT staff_row, 'unknown_referrer', agent_code FROM staff s
WHERE referrer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff o WHERE o.phone = s.referrer)
