-- The month's commissions per insurer and product, at the rates in force and at last month's closing rates.
-- uses: attribute_sales, net_and_converted_sales
WITH earned AS (
    SELECT upper(trim(r.provider, ' ')) AS provider, upper(r.product) AS product,
           s.paid_date BETWEEN valid_from AND valid_to AS applies,
           DATE '2026-02-28' BETWEEN valid_from AND valid_to AS applied,
           net_revenue * list_sum([bonus_rate, sm_or_rate, sd_or_rate, CASE WHEN contest = 1 THEN sm_io_rate END,
                                   CASE WHEN contest = 1 THEN sd_io_rate END]) AS paid
    FROM attribute_sales a
    JOIN policy_ledger s USING (entry_id)
    JOIN net_and_converted_sales USING (entry_id)
    JOIN rate_card r
      ON upper(trim(s.provider, ' ')) = upper(trim(r.provider, ' ')) AND upper(s.product) = upper(r.product)
    WHERE channel = 'Direct' AND s.paid_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
)
SELECT provider, product, coalesce(sum(paid) FILTER (WHERE applies), 0)::double AS commission,
       coalesce(sum(paid) FILTER (WHERE applied), 0)::double AS at_earlier_rates,
       coalesce(sum(paid * (applies::integer - applied::integer)), 0)::double AS difference
FROM earned
WHERE applies OR applied
GROUP BY ALL
