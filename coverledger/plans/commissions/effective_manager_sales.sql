-- The channel's monthly sales under each seller's manager, or else director.
-- uses: attribute_sales
SELECT date_trunc('month', paid_date)::date AS month,
       CASE WHEN sm_name IS NOT NULL THEN 'SM' WHEN sd_name IS NOT NULL THEN 'SD' ELSE 'none' END AS level,
       coalesce(sm_name, sd_name, '') AS leader, count(*) AS sales, count(DISTINCT agent_code) AS sellers,
       coalesce(sum(amount), 0)::bigint AS amount
FROM attribute_sales
WHERE channel = 'Direct' AND paid_date IS NOT NULL
GROUP BY ALL
