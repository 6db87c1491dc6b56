-- Every cell below the first row of each tab's newest copy, under a distinct column name.
-- uses: newest_sheet_rows
WITH positions AS (
    SELECT book_id, sheet, max(cells) FILTER (WHERE row_idx = 0) AS first_row,
           unnest(range(max(len(cells)))) AS col_idx
    FROM newest_sheet_rows
    GROUP BY book_id, sheet
), headings AS (
    SELECT book_id, sheet, col_idx, coalesce(first_row[col_idx + 1], '') AS heading,
           row_number() OVER (PARTITION BY book_id, sheet, heading ORDER BY col_idx) - 1 AS repeats
    FROM positions
)
SELECT book_id, sheet, row_idx, col_idx, left(regexp_replace(sheet, '[\\/?*\[\]:]', '', 'g'), 31) AS safe_name,
       CASE WHEN repeats = 0 THEN heading ELSE heading || '_' || repeats END AS column_name,
       cells[col_idx + 1] AS value
FROM newest_sheet_rows JOIN headings USING (book_id, sheet)
WHERE row_idx > 0
