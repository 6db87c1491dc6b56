-- The agents, new recruits and active sellers under each director's managers.
-- uses: team_members
SELECT upper(sd_name) AS sd_name, count(DISTINCT agent) AS agents, count(DISTINCT new_agent) AS new_agents,
       count(DISTINCT active_agent) AS active_agents
FROM team_members
WHERE sd_name IS NOT NULL
GROUP BY ALL
