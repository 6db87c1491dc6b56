-- Each expiring policy with the roster rows it names. Expects the table expiring_policies.
SELECT p.*, 'either' AS matched_by, r.* EXCLUDE (alias)
FROM expiring_policies p
LEFT JOIN (
    SELECT *, upper(ltrim(agent_name, '0')) AS alias FROM roster
    UNION
    SELECT *, upper(ltrim(phone, '0')) FROM roster
) r ON alias = seller_key
