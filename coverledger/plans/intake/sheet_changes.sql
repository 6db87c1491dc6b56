-- The rows kept, added and removed between successive copies of each tab.
-- uses: successive_copies
WITH contents AS (
    SELECT book_id, sheet, fetched_at, count(*) AS n,
           [{'position': i, 'text': cells[i]} FOR i IN range(1, len(cells) + 1) IF cells[i] <> ''] AS content
    FROM sheet_rows
    GROUP BY ALL
), sides AS (
    SELECT c.book_id, c.sheet, c.fetched_at, c.previous_at, r.content,
           sum(CASE WHEN r.fetched_at = c.previous_at THEN n ELSE 0 END) AS earlier,
           sum(CASE WHEN r.fetched_at = c.fetched_at THEN n ELSE 0 END) AS later
    FROM successive_copies c JOIN contents r USING (book_id, sheet)
    WHERE c.previous_at IS NOT NULL
    GROUP BY ALL
)
SELECT book_id, sheet, fetched_at, previous_at, sum(least(earlier, later))::bigint AS kept,
       sum(greatest(later - earlier, 0))::bigint AS added, sum(greatest(earlier - later, 0))::bigint AS removed
FROM sides
GROUP BY ALL
