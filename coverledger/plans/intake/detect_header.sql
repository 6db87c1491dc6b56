-- The header row of each health and motorbike tab.
-- uses: newest_sheet_rows
WITH texts AS (
    SELECT book_id, sheet, row_idx, lower(array_to_string([c FOR c IN cells IF c <> ''], ' ')) AS words
    FROM newest_sheet_rows
    WHERE sheet IN ('Sức khỏe', 'Thông tin cấp Bảo hiểm xe máy')
), headers AS (
    SELECT book_id, sheet,
           min(row_idx) FILTER (WHERE row_idx BETWEEN 0 AND 4 AND CASE
               WHEN sheet = 'Sức khỏe'
               THEN contains(words, 'stt') AND (contains(words, 'ngày') OR contains(words, 'người được'))
               ELSE contains(words, 'biển số xe') OR contains(words, 'khách hàng') END) AS found,
           coalesce(found, CASE WHEN sheet = 'Sức khỏe' THEN 2 ELSE 1 END) AS header_idx
    FROM texts
    GROUP BY book_id, sheet
)
SELECT book_id, sheet, header_idx, found IS NOT NULL AS detected,
       count(*) FILTER (WHERE row_idx > header_idx) AS data_rows
FROM headers JOIN texts USING (book_id, sheet)
GROUP BY book_id, sheet, header_idx, found
