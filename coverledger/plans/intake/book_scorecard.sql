-- Per book, the sales that can earn a commission and what the others lack.
-- uses: conform_sales, clean_sales, clean_roster, validate_layouts, newest_sheet_rows
WITH judged AS (
    SELECT book_id, 1 AS sales, s.paid_date IS NULL AS without_date, s.amount IS NULL AS without_amount,
           NOT EXISTS (SELECT 1 FROM clean_roster WHERE phone = ltrim(s.seller_ref, '0')) AS without_seller,
           NOT EXISTS (
               SELECT 1 FROM rate_card r
               WHERE upper(trim(r.provider, ' ')) = upper(s.provider) AND upper(r.product) = upper(s.product)
                 AND s.paid_date BETWEEN valid_from AND valid_to
                 AND coalesce(bonus_rate, sm_or_rate, sd_or_rate, sm_io_rate, sd_io_rate) IS NOT NULL
           ) AS without_rate
    FROM clean_sales s JOIN conform_sales typed USING (book_id, sheet, row_idx)
    WHERE coalesce(typed.seller_ref, typed.product, typed.contract_no) IS NOT NULL
), counted AS (
    SELECT *, NOT (without_date OR without_amount OR without_seller OR without_rate) AS usable FROM judged
    UNION ALL BY NAME
    SELECT book_id, status = 'rejected' AS rejected_tabs FROM validate_layouts WHERE status <> 'missing_tab'
    UNION ALL BY NAME
    SELECT book_id, 1 AS rejected_rows FROM newest_sheet_rows JOIN validate_layouts USING (book_id, sheet)
    WHERE status = 'rejected' AND row_idx > 0
)
SELECT *, usable / nullif(sales + rejected_rows, 0) AS usable_share
FROM (SELECT book_id, coalesce(sum(COLUMNS(* EXCLUDE book_id)), 0)::bigint FROM counted GROUP BY book_id)
