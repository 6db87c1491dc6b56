-- Each manager's team sales, commissions and headcounts for the month.
-- uses: manager_figures
SELECT * EXCLUDE (summed_rates) FROM manager_figures
