-- Each sale's customer key and its place among that customer's policies.
-- uses: keyed_sales
SELECT entry_id, customer_key,
       CASE WHEN customer_key IS NOT NULL
            THEN row_number() OVER (PARTITION BY customer_key ORDER BY start_date, entry_id) END AS position
FROM keyed_sales
