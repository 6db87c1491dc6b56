-- The amount that each premium text stands for. Expects the table conform_sales.
WITH dotted AS (
    SELECT DISTINCT amount AS raw, regexp_replace(amount, '[^0-9.,]', '', 'g') AS kept,
           replace(CASE WHEN contains(kept, ',') THEN replace(kept, '.', '') ELSE kept END, ',', '.') AS t
    FROM conform_sales
), cents AS (
    SELECT raw, string_split(t, '.') AS groups, replace(t, '.', '') AS digits,
           len(groups) > 1 AND len(groups[-1]) <= 2
               AND (len(groups) = 2 OR NOT list_contains(groups[:-2], '')) AS has_decimals,
           CASE WHEN digits <> '' AND len(ltrim(digits, '0')) < 30
                THEN (digits || repeat('0', CASE WHEN has_decimals THEN 2 - len(groups[-1]) ELSE 2 END))::hugeint
           END AS typed,
           CASE WHEN typed < 100000 THEN typed * 1000 ELSE typed END AS scaled
    FROM dotted
)
SELECT raw,
       try_cast(scaled // 100 + (scaled % 100 > 50 OR scaled % 200 = 150)::integer AS bigint) AS parsed
FROM cents
