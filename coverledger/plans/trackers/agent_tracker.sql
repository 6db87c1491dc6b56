-- Every agent of the channel with the month's sales and their referrals.
-- uses: priced_sales
SELECT a.staff_row, a.agent_code, a.agent_name, a.title, a.channel, a.sm_name, a.sd_name,
       coalesce(sum(amount), 0)::bigint AS amount, coalesce(sum(converted_sales), 0)::bigint AS converted_sales,
       coalesce(sum(net_revenue), 0)::bigint AS net_revenue,
       coalesce(sum(today_amount), 0)::bigint AS today_amount, coalesce(sum(ag_bonus), 0)::double AS ag_bonus,
       a.referrals
FROM (
    SELECT *, (SELECT count(*) FROM roster recruit
               WHERE ltrim(recruit.referrer_phone, '0') = nullif(ltrim(agent.phone, '0'), '')) AS referrals
    FROM roster agent
    WHERE channel = 'Direct' AND title = 'AG'
) a
LEFT JOIN (SELECT * FROM priced_sales WHERE is_reported) s
  ON trim(s.agent_code, ' ') = trim(a.agent_code, ' ') AND trim(s.agent_name, ' ') = trim(a.agent_name, ' ')
GROUP BY ALL
