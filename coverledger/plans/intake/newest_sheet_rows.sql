-- The rows of each tab's most recently fetched copy.
SELECT * FROM sheet_rows
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY book_id, sheet)
