-- Every filled date cell of the staff list with the date that it stands for.
-- uses: date_texts=staff_date_texts, date_readings
SELECT row_no, field, raw, parsed
FROM (
    SELECT row_no, unnest(['hire_date', 'title_date', 'dob']) AS field, unnest([hire_date, title_date, dob]) AS raw
    FROM staff_sheet
)
JOIN date_readings USING (raw)
