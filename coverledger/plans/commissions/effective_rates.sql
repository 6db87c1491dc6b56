-- Each sale with every rate in force on its payment date.
SELECT entry_id, rate_row, bonus_rate, sm_or_rate, sd_or_rate,
       CASE WHEN contest = 1 AND month(paid_date) BETWEEN 2 AND 6 THEN sm_io_rate END AS sm_io_rate,
       CASE WHEN contest = 1 AND month(paid_date) BETWEEN 2 AND 6 THEN sd_io_rate END AS sd_io_rate
FROM policy_ledger s
LEFT JOIN rate_card r
  ON upper(trim(s.provider, ' ')) = upper(trim(r.provider, ' ')) AND upper(s.product) = upper(r.product)
 AND paid_date BETWEEN valid_from AND valid_to
