-- The channel's sales of the month added up per seller and contract, numbered like ledger entries.
SELECT row_number() OVER (ORDER BY summed) AS entry_id, *
FROM (
    SELECT agent_code, agent_name, title, team_code, hire_date, sm_name, sd_name, contract_no, paid_date,
           product, provider, line, upper(sale_channel) AS sale_channel, sum(amount)::bigint AS amount
    FROM policy_ledger JOIN roster ON nullif(ltrim(seller_ref, '0'), '') = ltrim(phone, '0')
    WHERE channel = 'Direct' AND paid_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
    GROUP BY ALL
) summed
