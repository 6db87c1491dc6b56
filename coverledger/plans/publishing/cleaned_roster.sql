-- The cleaned staff list in the form of the roster.
-- uses: clean_roster
SELECT row_no AS staff_row, * EXCLUDE (row_no) FROM clean_roster
