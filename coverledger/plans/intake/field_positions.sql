-- Where each field stands in the newest copy of each sales tab, or null if it is missing there.
-- uses: newest_sheet_rows, layout_fields
WITH tabs AS (
    SELECT book_id, sheet, max(len(cells)) AS width, max(cells) FILTER (WHERE row_idx = 0) AS first_row
    FROM newest_sheet_rows
    GROUP BY ALL
)
SELECT book_id, sheet, line, is_strict, field,
       CASE WHEN fixed_position IS NULL THEN list_position(first_row, heading) - 1
            WHEN fixed_position < width THEN fixed_position END AS col_idx
FROM tabs JOIN layout_fields USING (sheet)
