-- Each sale with every roster row whose phone it names.
SELECT entry_id, staff_row, paid_date, amount, agent_code, agent_name, title, channel, team_code, sm_name, sd_name
FROM policy_ledger JOIN roster ON nullif(ltrim(seller_ref, '0'), '') = ltrim(phone, '0')
