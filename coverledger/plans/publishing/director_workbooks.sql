-- For every regional director, the row count and the total of each measure of each of the eight reports.
-- uses: sales_detail, agent_tracker, manager_tracker, director_tracker, channel_tracker
-- uses: renewal_detail, renewal_by_manager, renewal_by_director, report_bundle
WITH stacked AS (
    SELECT 'sales_detail' AS report, * FROM sales_detail
    UNION ALL BY NAME SELECT 'agent_tracker' AS report, * FROM agent_tracker
    UNION ALL BY NAME SELECT 'manager_tracker' AS report, * FROM manager_tracker
    UNION ALL BY NAME SELECT 'director_tracker' AS report, * FROM director_tracker
    UNION ALL BY NAME SELECT 'channel_tracker' AS report, * FROM channel_tracker
    UNION ALL BY NAME SELECT 'renewal_detail' AS report, * FROM renewal_detail
    UNION ALL BY NAME SELECT 'renewal_by_manager' AS report, * FROM renewal_by_manager
    UNION ALL BY NAME SELECT 'renewal_by_director' AS report, * FROM renewal_by_director
),
sums AS (
    SELECT coalesce(upper(sd_name), '') AS director, report, count(*) AS row_count,
           coalesce(sum(COLUMNS('amount|_sales|revenue|bonus|_or$|_io$|referrals|agents|policies|premium')
               ::decimal(38, 6)), 0)::double
    FROM stacked
    GROUP BY director, report
),
figures AS (UNPIVOT sums ON COLUMNS(* EXCLUDE (director, report, row_count)) INTO NAME measure VALUE total)
SELECT director, report, measure, coalesce(row_count, 0) AS row_count, total
FROM (SELECT DISTINCT director FROM sums)
CROSS JOIN (SELECT report, measure FROM report_bundle)
LEFT JOIN figures USING (director, report, measure)
