-- The row count and the total of each measure of each of the eight reports.
-- uses: sales_detail, agent_tracker, manager_tracker, director_tracker, channel_tracker
-- uses: renewal_detail, renewal_by_manager, renewal_by_director
WITH sums AS (
    SELECT 'sales_detail' AS report, count(*) AS row_count,
           coalesce(sum(COLUMNS('^(amount|net_revenue|ag_bonus|s[md]_(or|io))$')), 0)::double
    FROM sales_detail
    UNION ALL BY NAME
    SELECT 'agent_tracker' AS report, count(*) AS row_count,
           coalesce(sum(COLUMNS('amount|converted_sales|net_revenue|ag_bonus|referrals')), 0)::double
    FROM agent_tracker
    UNION ALL BY NAME
    SELECT 'manager_tracker' AS report, count(*) AS row_count,
           coalesce(sum(COLUMNS('amount|net_revenue|ag_bonus|sm_or|sm_io|agents')), 0)::double
    FROM manager_tracker
    UNION ALL BY NAME
    SELECT 'director_tracker' AS report, count(*) AS row_count, coalesce(sum(COLUMNS(* EXCLUDE sd_name)), 0)::double
    FROM director_tracker
    UNION ALL BY NAME
    SELECT 'channel_tracker' AS report, count(*) AS row_count,
           coalesce(sum(COLUMNS(* EXCLUDE (cd_code, cd_name, sd_name))), 0)::double
    FROM channel_tracker
    UNION ALL BY NAME
    SELECT 'renewal_detail' AS report, count(*) AS row_count, coalesce(sum(COLUMNS('amount')), 0)::double
    FROM renewal_detail
    UNION ALL BY NAME
    SELECT 'renewal_by_manager' AS report, count(*) AS row_count,
           coalesce(sum(COLUMNS('policies|premium')), 0)::double
    FROM renewal_by_manager
    UNION ALL BY NAME
    SELECT 'renewal_by_director' AS report, count(*) AS row_count,
           coalesce(sum(COLUMNS('policies|premium')), 0)::double
    FROM renewal_by_director
)
SELECT report, measure, row_count, CASE WHEN row_count > 0 THEN summed END AS total
FROM (UNPIVOT sums ON COLUMNS(* EXCLUDE (report, row_count)) INTO NAME measure VALUE summed)
