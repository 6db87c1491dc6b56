-- Renewed policies by the insurer they left and the one they went to.
-- uses: policy_renewals
SELECT coalesce(upper(trim(p.provider, ' ')), '') AS from_provider,
       coalesce(upper(trim(n.provider, ' ')), '') AS to_provider, count(*) AS renewals,
       coalesce(sum(p.amount), 0)::bigint AS premium_before, sum(renewed_amount)::bigint AS premium_after,
       count(*) FILTER (WHERE nullif(upper(ltrim(p.seller_ref, '0')), '')
                              <> nullif(upper(ltrim(n.seller_ref, '0')), '')) AS seller_changed,
       count(*) FILTER (WHERE gap_days > 0) AS late
FROM policy_renewals r
JOIN policy_ledger p ON p.entry_id = r.entry_id
JOIN policy_ledger n ON n.entry_id = r.renewal_entry_id
WHERE renewed
GROUP BY ALL
