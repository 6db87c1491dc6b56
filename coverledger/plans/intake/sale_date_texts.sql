-- The distinct date cells of the sales tabs. Expects the table conform_sales.
SELECT DISTINCT unnest([paid_date, start_date, end_date, insured_dob, buyer_dob]) AS raw FROM conform_sales
