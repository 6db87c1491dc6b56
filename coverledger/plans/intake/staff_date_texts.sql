-- The distinct date cells of the staff list.
SELECT DISTINCT unnest([hire_date, title_date, dob]) AS raw FROM staff_sheet
