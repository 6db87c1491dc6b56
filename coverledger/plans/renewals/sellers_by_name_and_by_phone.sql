-- Each expiring policy looked up twice. Expects the table expiring_policies.
SELECT p.*, 'name' AS matched_by, r.*
FROM expiring_policies p LEFT JOIN roster r ON upper(ltrim(agent_name, '0')) = seller_key
UNION ALL
SELECT p.*, 'phone', r.*
FROM expiring_policies p LEFT JOIN roster r ON upper(ltrim(phone, '0')) = seller_key
