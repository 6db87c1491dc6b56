-- The named people of the staff list, with stray white space removed.
SELECT row_no,
       regexp_replace(regexp_replace(regexp_replace(COLUMNS(* EXCLUDE row_no),
           '[\t\r\n]+', ' ', 'g'), '[\pZ\t-\r\x85]{2,}', ' ', 'g'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
FROM staff_sheet s
WHERE s.agent_name IS NOT NULL
