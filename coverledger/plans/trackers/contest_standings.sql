-- The ten best teams of each year's contest.
-- uses: priced_sales
SELECT year(paid_date) AS contest_year, team_code, sm_name,
       rank() OVER (PARTITION BY year(paid_date) ORDER BY sum(sm_io) DESC) AS place,
       sum(sm_io)::double AS sm_io, sum(net_revenue)::bigint AS net_revenue, count(DISTINCT agent_code) AS sellers
FROM priced_sales
WHERE channel = 'Direct' AND sm_io IS NOT NULL AND team_code IS NOT NULL AND sm_name IS NOT NULL
GROUP BY year(paid_date), team_code, sm_name
QUALIFY place <= 10
