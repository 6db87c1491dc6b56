-- Each document without the lines that lie in a later occurrence of three consecutive non-blank lines.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), windows AS (
    SELECT doc_id, number, lead(number, 2) OVER own AS last, [bare, lead(bare) OVER own, lead(bare, 2) OVER own] AS seen
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines)
    WHERE bare <> ''
    WINDOW own AS (PARTITION BY doc_id ORDER BY number)
), gone AS (
    SELECT DISTINCT doc_id, unnest(range(number, last + 1)) AS number
    FROM (FROM windows WHERE last IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seen ORDER BY doc_id, number) > 1)
), spans AS (
    SELECT doc_id, min(number) AS first, count(*) AS size
    FROM (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run FROM gone)
    GROUP BY doc_id, run
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed, 0)::bigint AS n_removed, coalesce(removed, '') AS removed
FROM documents
LEFT JOIN (SELECT doc_id, count(*) AS n_lines FROM lines GROUP BY doc_id) USING (doc_id)
LEFT JOIN (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
    FROM lines ANTI JOIN gone USING (doc_id, number) GROUP BY doc_id
) USING (doc_id)
LEFT JOIN (
    SELECT doc_id, sum(size) AS n_removed, string_agg(first || ':' || (first + size), ',' ORDER BY first) AS removed
    FROM spans GROUP BY doc_id
) USING (doc_id)
