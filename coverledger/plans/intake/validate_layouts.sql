-- The state of each of the seven sales tabs in each book.
-- uses: newest_sheet_rows, layout_fields, field_positions
WITH expected AS (
    SELECT book_id, max(fetched_at) AS last_fetch, unnest((SELECT list(DISTINCT sheet) FROM layout_fields)) AS sheet
    FROM sheet_rows
    GROUP BY book_id
), copies AS (
    SELECT book_id, sheet, fetched_at, count(*) AS row_count FROM newest_sheet_rows GROUP BY ALL
), faults AS (
    SELECT book_id, sheet, is_strict, string_agg(field, ',' ORDER BY field) AS missing
    FROM field_positions
    WHERE col_idx IS NULL
    GROUP BY ALL
)
SELECT book_id, sheet,
       CASE WHEN row_count IS NULL THEN 'missing_tab' WHEN is_strict THEN 'rejected'
            WHEN missing IS NOT NULL THEN 'incomplete' WHEN fetched_at < last_fetch THEN 'stale'
            ELSE 'ok' END AS status,
       coalesce(missing, '') AS missing_fields, coalesce(row_count, 0) AS row_count
FROM expected LEFT JOIN copies USING (book_id, sheet) LEFT JOIN faults USING (book_id, sheet)
