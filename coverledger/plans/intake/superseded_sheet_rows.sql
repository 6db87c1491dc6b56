-- The rows of all but the newest copy of each tab.
SELECT * FROM sheet_rows
QUALIFY fetched_at < max(fetched_at) OVER (PARTITION BY book_id, sheet)
