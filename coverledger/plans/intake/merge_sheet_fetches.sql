-- The table of current rows after applying each tab's copies one by one.
-- uses: successive_copies
WITH RECURSIVE numbered AS (
    SELECT * FROM sheet_rows JOIN successive_copies USING (book_id, sheet, fetched_at)
), state AS (
    SELECT book_id, sheet, row_idx, copy_no, cells, fetched_at AS inserted_at, fetched_at AS updated_at,
           0::bigint AS updates
    FROM numbered n
    WHERE NOT EXISTS (
        SELECT 1 FROM numbered p
        WHERE p.book_id = n.book_id AND p.sheet = n.sheet AND p.row_idx = n.row_idx AND p.copy_no = n.copy_no - 1
    )
    UNION ALL
    SELECT n.book_id, n.sheet, n.row_idx, n.copy_no, n.cells, s.inserted_at,
           CASE WHEN n.cells IS DISTINCT FROM s.cells THEN n.fetched_at ELSE s.updated_at END,
           s.updates + (n.cells IS DISTINCT FROM s.cells)::bigint
    FROM state s
    JOIN numbered n
      ON n.book_id = s.book_id AND n.sheet = s.sheet AND n.row_idx = s.row_idx AND n.copy_no = s.copy_no + 1
)
SELECT book_id, sheet, row_idx, coalesce(array_to_string([coalesce(c, '') FOR c IN cells], '|'), '') AS row_text,
       inserted_at, updated_at, updates
FROM state
QUALIFY copy_no = max(copy_no) OVER (PARTITION BY book_id, sheet)
