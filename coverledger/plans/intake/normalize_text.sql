-- Every sale's seller, insured person and contract number in their tidied spelling.
-- uses: conform_sales, tidied_sales
SELECT book_id, sheet, row_idx, seller_ref, insured_name, contract_no FROM tidied_sales
