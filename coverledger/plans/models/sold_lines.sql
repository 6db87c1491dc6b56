-- The seller and line of each sale that enters a seller's mix.
-- uses: sales_of_known_sellers
SELECT phone, line FROM sales_of_known_sellers WHERE line IS NOT NULL
