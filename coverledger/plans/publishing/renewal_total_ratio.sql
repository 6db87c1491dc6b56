-- The directors' renewal summary with its total row and percentages.
-- uses: renewal_by_director
WITH listed AS (
    SELECT false AS is_total,
           * REPLACE (coalesce(premium_due, 0) AS premium_due, coalesce(premium_renewed, 0) AS premium_renewed)
    FROM renewal_by_director
), closed AS (
    SELECT * FROM listed
    UNION ALL
    SELECT true, NULL, NULL, 'TỔNG CỘNG', NULL, sum(policies)::bigint, sum(premium_due)::bigint,
           sum(premium_renewed)::bigint,
           CASE WHEN sum(premium_due) > 0 THEN sum(premium_renewed) / sum(premium_due) ELSE 0 END
    FROM listed
    HAVING count(*) > 0
)
SELECT *, CASE WHEN renewal_ratio IS NULL THEN '' WHEN premium_due <= 0 THEN '0.00%'
               ELSE ((premium_renewed::hugeint * 20000 + sign(premium_renewed) * premium_due)
                     // (premium_due::hugeint * 2))::decimal(30, 0) * 0.01 || '%' END AS ratio_text
FROM closed
