-- Each director's sales, commissions and headcounts for the month.
-- uses: priced_contracts, manager_credits, director_headcount
WITH overrides AS (
    SELECT upper(sd_name) AS region, round(sum(sm_or)) AS sm_or, round(sum(sm_io)) AS sm_io
    FROM manager_credits
    GROUP BY ALL
)
SELECT c.sd_name, coalesce(sum(amount), 0)::bigint AS amount, coalesce(sum(net_revenue), 0)::bigint AS net_revenue,
       coalesce(sum(ag_bonus), 0)::double AS ag_bonus, coalesce(o.sm_or, 0)::double AS sm_or,
       coalesce(sum(sd_or), 0)::double AS sd_or, coalesce(h.new_agents, 0) AS new_agents,
       coalesce(h.agents, 0) AS agents, coalesce(h.active_agents, 0) AS active_agents,
       coalesce(o.sm_io, 0)::double AS sm_io, coalesce(sum(sd_io), 0)::double AS sd_io
FROM priced_contracts c
LEFT JOIN overrides o ON o.region = upper(c.sd_name)
LEFT JOIN director_headcount h ON h.sd_name = upper(c.sd_name)
WHERE c.sd_name IS NOT NULL
GROUP BY ALL
