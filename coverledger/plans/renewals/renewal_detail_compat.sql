-- The renewal list with sellers looked up once by name and once by phone.
-- uses: expiring_policies, looked_up=sellers_by_name_and_by_phone, channel_renewals
SELECT * FROM channel_renewals
