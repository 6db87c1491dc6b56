-- The channel's expiring policies with seller, renewal, deadline and status.
-- uses: expiring_policies, looked_up=sellers_by_name_or_phone, channel_renewals
SELECT * EXCLUDE (matched_by) FROM channel_renewals
