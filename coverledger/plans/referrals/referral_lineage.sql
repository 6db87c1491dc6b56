-- Each person's first referrer, the steps to them, and whether the chain comes back.
-- uses: referral_paths
SELECT phone, max(beyond) FILTER (WHERE steps = 0) AS referrer_phone,
       max(reached) FILTER (WHERE beyond IS NULL) AS root_phone, max(steps) FILTER (WHERE beyond IS NULL) AS depth,
       coalesce(bool_or(beyond = phone), false) AS on_loop
FROM referral_paths
GROUP BY phone
