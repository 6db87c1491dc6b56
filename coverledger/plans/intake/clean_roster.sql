-- The typed roster.
-- uses: staff_sheet=squeezed_staff, date_texts=staff_date_texts, date_readings
SELECT row_no, agent_code, agent_name, nullif(ltrim(phone, '0'), '') AS phone,
       CASE WHEN is_director THEN 'CD' ELSE title END AS title, status, channel_raw,
       CASE WHEN is_director THEN 'Direct'
            WHEN channel_raw IN ('Elite', 'H.O', 'TSA', 'CTV_TSA (TSA 2)') THEN channel_raw
            WHEN channel_raw = 'CTV_TSA (TSA2)' THEN 'CTV_TSA (TSA 2)'
            WHEN contains(upper(channel_raw), 'DIRECT') THEN 'Direct' ELSE 'Core Agency' END AS channel,
       nullif(ltrim(team_code, '0'), '') AS team_code,
       CASE WHEN is_director THEN 'ĐÀO THỬ MẪU' ELSE sm_name END AS sm_name,
       CASE WHEN is_director THEN 'ĐÀO THỬ MẪU' ELSE sd_name END AS sd_name,
       sd_code, nullif(ltrim(referrer_phone, '0'), '') AS referrer_phone,
       (SELECT parsed FROM date_readings WHERE raw = s.hire_date) AS hire_date,
       (SELECT parsed FROM date_readings WHERE raw = s.title_date) AS title_date,
       (SELECT parsed FROM date_readings WHERE raw = s.dob) AS dob
FROM (SELECT *, contains(upper(agent_name), 'ĐÀO THỬ MẪU') AS is_director FROM staff_sheet) s
