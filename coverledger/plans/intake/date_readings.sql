-- The date that each text stands for. Expects a table date_texts (raw) with distinct values.
WITH stripped AS (
    SELECT raw, regexp_replace(regexp_replace(raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
                               ' \d{1,2}:\d\d(:\d\d)?$', '') AS t
    FROM date_texts
), ordered AS (
    SELECT raw, regexp_extract_all(t, '\d+') AS n,
           [len(x) > 2 OR try_cast(x AS integer) > 31 FOR x IN n] AS is_big,
           lower(regexp_extract(t, '[A-Za-z]+')) AS word,
           [lower(monthname(make_date(2000, m, 1))) FOR m IN range(1, 13)] AS months,
           regexp_matches(t, '^\d{4}-|/') AS may_swap,
           CASE WHEN regexp_matches(t, '^\d{4}-\d{1,2}-\d') THEN [n[1], n[2], n[3][1:2]]
                WHEN regexp_full_match(t, '\d+ */ *\d+ */ *\d+ *')
                THEN CASE WHEN is_big[1] AND NOT is_big[3] THEN n ELSE list_reverse(n) END
                WHEN regexp_full_match(t, '\d{1,2}-\d{1,2}-(\d\d|\d{4})|\d{1,2}\.\d{1,2}\.\d{4}')
                THEN list_reverse(n)
                WHEN regexp_full_match(t, '\d{8}') THEN [t[1:4], t[5:6], t[7:8]]
                WHEN regexp_full_match(t, '\d{1,2} [A-Za-z]{3} \d{4}')
                THEN [n[2], list_position([m[1:3] FOR m IN months], word)::varchar, n[1]]
                WHEN regexp_full_match(t, '[A-Za-z]+ \d{1,2}, \d{4}')
                THEN [n[2], list_position(months, word)::varchar, n[1]] END AS ymd
    FROM stripped
), numbers AS (
    SELECT raw, may_swap, try_cast(ymd[1] AS integer) AS typed_year,
           CASE len(ymd[1]) WHEN 1 THEN 2020 + typed_year
                            WHEN 2 THEN typed_year + CASE WHEN typed_year > 30 THEN 1900 ELSE 2000 END
                            WHEN 3 THEN 2000 + typed_year % 100 ELSE typed_year END AS y,
           try_cast(ymd[2] AS integer) AS m, try_cast(ymd[3] AS integer) AS d
    FROM ordered
)
SELECT raw,
       CASE WHEN y BETWEEN 1901 AND 9999
            THEN coalesce(try(make_date(y, m, d)), CASE WHEN may_swap THEN try(make_date(y, d, m)) END)
       END AS parsed
FROM numbers
