-- Each person of the roster with their referrer, if that is a known person.
WITH people AS (
    SELECT ltrim(phone, '0') AS phone, ltrim(referrer_phone, '0') AS named
    FROM roster r
    WHERE ltrim(r.phone, '0') <> ''
    QUALIFY row_number() OVER (PARTITION BY ltrim(r.phone, '0') ORDER BY staff_row) = 1
)
SELECT p.phone, known.phone AS referrer_phone FROM people p LEFT JOIN people known ON known.phone = p.named
