-- The sales of the lines whose policies are renewed.
-- uses: keyed_sales
SELECT *, coalesce(contains(sale_channel, 'enew'), false) AS is_marked
FROM keyed_sales
WHERE line IN ('BHSK', 'BHOTO', 'BHXM')
