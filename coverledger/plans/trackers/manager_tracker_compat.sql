-- The manager report with incentive rates added up in place of money.
-- uses: manager_figures
SELECT * EXCLUDE (sm_io, summed_rates), summed_rates AS sm_io FROM manager_figures
