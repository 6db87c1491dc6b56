-- The sellers and customer keys that stand on at least one in 500 of the filled rows.
-- uses: keyed_sales
SELECT field, value, count(*) AS estimate, (sum(count(*)) OVER (PARTITION BY field))::bigint AS total
FROM (
    SELECT unnest(['seller_ref', 'customer_key']) AS field,
           unnest([upper(ltrim(seller_ref, '0')), customer_key]) AS value
    FROM keyed_sales
)
WHERE value <> ''
GROUP BY field, value
QUALIFY estimate * 500 >= total
