-- Renewal figures per expiry month and director.
-- uses: renewal_detail
SELECT *, CASE WHEN premium_due > 0
               THEN (premium_renewed::hugeint * 20000 + sign(premium_renewed) * premium_due)
                    // (premium_due::hugeint * 2) / 10000 ELSE 0 END AS renewal_ratio
FROM (
    SELECT expiry_month, m.agent_code AS sd_code, d.sd_name, m.title, count(contract_no) AS policies,
           sum(amount)::bigint AS premium_due, sum(renewed_amount)::bigint AS premium_renewed
    FROM renewal_detail d
    LEFT JOIN (SELECT DISTINCT agent_code, agent_name, title FROM roster WHERE channel = 'Direct') m
      ON upper(m.agent_name) = upper(d.sd_name)
    WHERE d.sd_name IS NOT NULL
    GROUP BY ALL
)
