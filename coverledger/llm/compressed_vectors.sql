-- Six rounds of Lloyd's algorithm per part, with every part measured against every entry.
WITH RECURSIVE whole AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(4096 * x::double)::bigint) AS v,
           row_number() OVER (ORDER BY vec_id) - 1 AS place
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), components AS (
    SELECT vec_id, place, unnest(v) AS x, unnest(range(len(v))) AS position, position // (len(v) // 8) AS part
    FROM whole
), codebooks AS (
    SELECT 0 AS round, part, place AS entry, position, x AS value FROM components WHERE place < 16
    UNION ALL (
        WITH distances AS (
            SELECT vec_id, part, entry, sum((x - value) * (x - value)) AS distance
            FROM components JOIN codebooks USING (part, position)
            GROUP BY ALL
        ), nearest AS (
            SELECT vec_id, part, first(entry ORDER BY distance, entry) AS entry FROM distances GROUP BY ALL
        ), means AS (
            SELECT entry, position, floor(sum(x) / count(*))::bigint AS mean
            FROM nearest JOIN components USING (vec_id, part)
            GROUP BY ALL
        )
        SELECT round + 1, part, entry, position, coalesce(mean, value)
        FROM codebooks LEFT JOIN means USING (entry, position)
        WHERE round < 6
    )
), fitted AS (
    SELECT * FROM codebooks WHERE round = 6
), measured AS (
    SELECT vec_id, part, entry, sum((x - value) * (x - value)) AS distance
    FROM components JOIN fitted USING (part, position)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
), coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::bigint AS error
    FROM measured
    GROUP BY vec_id
)
SELECT vec_id, code, error, sum(error) OVER (PARTITION BY label)::bigint AS label_error,
       (SELECT sha256(string_agg(value, ',' ORDER BY part, entry, position)) FROM fitted) AS codebooks_sha256
FROM coded JOIN whole USING (vec_id)
