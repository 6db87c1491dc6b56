-- The health and car rows of the sales list, and their total.
-- uses: exact_sales_detail
WITH kept AS (SELECT * FROM exact_sales_detail WHERE line IN ('BHSK', 'BHOTO'))
SELECT * REPLACE (amount::bigint AS amount, net_revenue::bigint AS net_revenue, sm_or::double AS sm_or,
                  sd_or::double AS sd_or, ag_bonus::double AS ag_bonus, sm_io::double AS sm_io,
                  sd_io::double AS sd_io)
FROM (
    SELECT *, false AS is_total FROM kept
    UNION ALL BY NAME
    SELECT 'TỔNG CỘNG' AS agent_name, true AS is_total,
           coalesce(sum(COLUMNS(['amount', 'net_revenue', 'sm_or', 'sd_or', 'ag_bonus', 'sm_io', 'sd_io'])), 0)
    FROM kept
    HAVING count(*) > 0
)
