-- Pairs of folded names with the same birth date that are one code point apart.
-- uses: keyed_sales
WITH people AS (
    SELECT insured_dob, folded_name AS name, count(*) AS policies
    FROM keyed_sales
    WHERE insured_dob IS NOT NULL AND folded_name <> ''
    GROUP BY ALL
), cuts AS (
    SELECT insured_dob, a.name AS name_a, b.name AS name_b, a.policies AS policies_a, b.policies AS policies_b,
           unnest(range(least(len(a.name), len(b.name)) + 1)) AS same
    FROM people a JOIN people b USING (insured_dob)
    WHERE a.name < b.name AND abs(len(a.name) - len(b.name)) <= 1
)
SELECT DISTINCT * EXCLUDE (same)
FROM cuts
WHERE left(name_a, same) = left(name_b, same)
  AND (substr(name_a, same + 2) IN (substr(name_b, same + 1), substr(name_b, same + 2))
       OR substr(name_a, same + 1) = substr(name_b, same + 2))
