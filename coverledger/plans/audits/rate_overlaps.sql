-- The pairs of rates that share a day, with the sales paid in that time.
WITH card AS (
    SELECT * REPLACE (upper(trim(provider, ' ')) AS provider, upper(product) AS product),
           [bonus_rate, sm_or_rate, sd_or_rate, sm_io_rate, sd_io_rate, contest] AS terms
    FROM rate_card
    WHERE valid_from <= valid_to
), pairs AS (
    SELECT provider, product, a.rate_row, b.rate_row AS other_rate_row,
           greatest(a.valid_from, b.valid_from) AS overlap_from, least(a.valid_to, b.valid_to) AS overlap_to,
           a.terms IS NOT DISTINCT FROM b.terms AS same_rates
    FROM card a JOIN card b USING (provider, product)
    WHERE a.rate_row < b.rate_row AND overlap_from <= overlap_to
)
SELECT p.* EXCLUDE (provider, product), count(entry_id) AS sales, coalesce(sum(amount), 0)::bigint AS amount
FROM pairs p
LEFT JOIN policy_ledger s
  ON upper(trim(s.provider, ' ')) = p.provider AND upper(s.product) = p.product
 AND paid_date BETWEEN overlap_from AND overlap_to
GROUP BY ALL
