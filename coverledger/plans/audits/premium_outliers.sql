-- The premiums that are a hundred times above or below their product's median.
WITH ranked AS (
    SELECT entry_id, upper(product) AS product, amount,
           row_number() OVER (PARTITION BY upper(product) ORDER BY amount) AS place,
           count(*) OVER (PARTITION BY upper(product)) AS n
    FROM policy_ledger
    WHERE amount > 0 AND product IS NOT NULL
)
SELECT entry_id, product, amount, median_amount,
       CASE WHEN amount >= median_amount::hugeint * 100 THEN 'high'
            WHEN amount::hugeint * 100 <= median_amount THEN 'low' END AS direction
FROM ranked JOIN (SELECT product, amount AS median_amount FROM ranked WHERE place = ceil(n / 2)) USING (product)
WHERE direction IS NOT NULL
