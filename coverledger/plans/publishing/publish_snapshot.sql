-- The agent report as it stood at the last run of yesterday and of today.
-- uses: agent_tracker, priced_sales
SELECT 2026::bigint AS report_year, 3::bigint AS report_month, moment::date AS run_date, a.staff_row,
       a.agent_code, a.agent_name, coalesce(sum(s.amount), 0)::bigint AS amount,
       coalesce(sum(s.converted_sales), 0)::bigint AS converted_sales,
       coalesce(sum(s.net_revenue), 0)::bigint AS net_revenue,
       coalesce(sum(s.amount) FILTER (WHERE paid_date = moment::date), 0)::bigint AS today_amount,
       coalesce(sum(s.ag_bonus), 0)::double AS ag_bonus, a.referrals
FROM (SELECT *, unnest([TIMESTAMP '2026-03-15 17:28', TIMESTAMP '2026-03-16 16:11']) AS moment FROM agent_tracker) a
LEFT JOIN (SELECT * FROM priced_sales WHERE is_reported) s
  ON trim(s.agent_code, ' ') = trim(a.agent_code, ' ') AND trim(s.agent_name, ' ') = trim(a.agent_name, ' ')
 AND coalesce(entered_at, TIMESTAMP '-infinity') < moment
GROUP BY moment, a.staff_row, a.agent_code, a.agent_name, a.referrals
