-- Per document, the words that lie in an occurrence of a benchmark item's window, and those items.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 13) AS width
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), sized AS (
    SELECT is_item, id, words, width FROM texts WHERE is_item AND width > 0
    UNION ALL
    SELECT is_item, id, words, unnest((SELECT list(DISTINCT width) FROM texts WHERE is_item AND width > 0))
    FROM texts WHERE NOT is_item
), windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS first,
           unnest(list_transform(range(len(words) - width + 1), lambda i: words[i + 1:i + width])) AS content
    FROM sized
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT d.id AS doc_id, i.id::varchar AS item, unnest(range(d.first, d.first + d.width)) AS word
        FROM (FROM windows WHERE NOT is_item) d JOIN (FROM windows WHERE is_item) i USING (content)
    )
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits ON doc_id = id
WHERE NOT is_item
