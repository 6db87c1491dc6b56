-- Each sale with the household that it reaches through shared values.
-- uses: keyed_sales
WITH RECURSIVE links AS (
    SELECT entry_id, unnest([1, 2, 3, 4]) AS kind,
           nullif(unnest([CASE WHEN insured_dob IS NOT NULL AND folded_name <> '' THEN customer_key END,
                          ltrim(customer_phone, '0'), plate, contract_no]), '') AS shared
    FROM keyed_sales
), neighbours AS (
    SELECT DISTINCT a.entry_id AS here, b.entry_id AS there FROM links a JOIN links b USING (kind, shared)
), reach AS (
    SELECT entry_id, entry_id AS origin FROM keyed_sales
    UNION
    SELECT there, origin FROM reach JOIN neighbours ON here = entry_id WHERE origin < there
)
SELECT entry_id, household_id, count(*) OVER household AS policies,
       coalesce(sum(amount) OVER household, 0)::bigint AS amount
FROM (SELECT entry_id, min(origin) AS household_id FROM reach GROUP BY ALL) JOIN keyed_sales USING (entry_id)
WINDOW household AS (PARTITION BY household_id)
