-- The unrenewed expiring policies without a serving seller, and who should take them over.
-- uses: renewal_detail
WITH leaders AS (
    SELECT upper(trim(agent_name, ' ')) FROM roster
    WHERE upper(status) IN ('A', 'P') AND regexp_matches(upper(title), 'SM|SD|^CD$')
)
SELECT entry_id, insured_name, end_date, renewal_status, amount,
       CASE WHEN staff_row IS NULL THEN 'unknown_seller' ELSE 'seller_inactive' END AS reason, agent_code,
       CASE WHEN upper(trim(sm_name, ' ')) IN (FROM leaders) THEN sm_name
            WHEN upper(trim(sd_name, ' ')) IN (FROM leaders) THEN sd_name ELSE 'ĐÀO THỬ MẪU' END AS hand_to
FROM renewal_detail
WHERE renewal_status <> 'renewed' AND entry_id NOT IN (
    SELECT entry_id FROM renewal_detail JOIN roster USING (staff_row) WHERE upper(status) IN ('A', 'P')
)
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY staff_row) = 1
