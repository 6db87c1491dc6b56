-- What each seller, manager and director is owed per month.
-- uses: priced_sales
WITH entries AS (
    SELECT date_trunc('month', paid_date)::date AS month, unnest(['AG', 'SM', 'SD']) AS role,
           unnest([agent_code, sm_name, sd_name]) AS named, unnest([ag_bonus, sm_or, sd_or]) AS earned,
           unnest([NULL, sm_io, sd_io]) AS won
    FROM priced_sales
    WHERE channel = 'Direct' AND paid_date IS NOT NULL
), statements AS (
    SELECT month, role, coalesce(upper(trim(named, ' ')), '') AS payee, count(*) AS entries,
           round(coalesce(sum(earned), 0))::bigint AS commission, round(coalesce(sum(won), 0))::bigint AS incentive
    FROM entries
    GROUP BY ALL
)
SELECT *, commission + incentive AS payable,
       (sum(commission + incentive) OVER (PARTITION BY role, payee, year(month) ORDER BY month))::bigint
           AS year_to_date
FROM statements
