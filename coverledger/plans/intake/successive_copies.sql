-- Each copy of a tab with its number and the time of the copy before it.
SELECT *, row_number() OVER tab AS copy_no, lag(fetched_at) OVER tab AS previous_at
FROM (SELECT DISTINCT book_id, sheet, fetched_at FROM sheet_rows)
WINDOW tab AS (PARTITION BY book_id, sheet ORDER BY fetched_at)
