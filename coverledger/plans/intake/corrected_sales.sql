-- What each seller had and has of the sales that changed between the last two copies of their tab.
-- uses: previous_sales, described_sales, validate_layouts
WITH both_copies AS (
    SELECT *, false AS is_newest FROM previous_sales UNION ALL SELECT *, true FROM described_sales
), gone AS (
    FROM previous_sales EXCEPT ALL FROM described_sales
), sellers AS (
    SELECT book_id, sheet, sale, is_numbered, seller,
           count(*) FILTER (NOT is_newest) AS rows_before, sum(amount) FILTER (NOT is_newest)::bigint AS amount_before,
           count(*) FILTER (is_newest) AS rows_after, sum(amount) FILTER (is_newest)::bigint AS amount_after
    FROM both_copies SEMI JOIN (FROM validate_layouts WHERE status <> 'rejected') USING (book_id, sheet)
    SEMI JOIN (FROM gone UNION FROM previous_sales WHERE is_numbered) USING (book_id, sheet, sale, is_numbered)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN min(rows_after - rows_before) OVER own < 0 AND max(rows_after - rows_before) OVER own > 0
                 AND rows_before <> rows_after THEN 'seller'
            WHEN rows_after < rows_before THEN 'removed' ELSE 'amount' END AS change
FROM sellers
WHERE rows_before <> rows_after OR amount_before IS DISTINCT FROM amount_after
WINDOW own AS (PARTITION BY book_id, sheet, sale, is_numbered)
