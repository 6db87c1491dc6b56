-- The cleaned sales, numbered by their place in the books.
-- uses: clean_sales
SELECT row_number() OVER (ORDER BY book_id, sheet, row_idx) AS entry_id, * FROM clean_sales
