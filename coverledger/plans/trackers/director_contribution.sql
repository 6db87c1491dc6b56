-- The directors ranked by the month's sales, with their shares and numbers of managers.
-- uses: director_tracker
WITH regions AS (
    SELECT upper(sd_name) AS sd_name, sum(amount)::bigint AS amount FROM director_tracker GROUP BY ALL
)
SELECT sd_name, row_number() OVER ranking AS position, amount,
       CASE WHEN sum(amount) OVER () > 0 THEN amount / sum(amount) OVER () END AS share,
       CASE WHEN sum(amount) OVER () > 0 THEN sum(amount) OVER ranking / sum(amount) OVER () END AS running_share,
       (SELECT count(DISTINCT agent_code) FROM roster m
        WHERE channel = 'Direct' AND contains(upper(title), 'SM') AND upper(m.sd_name) = r.sd_name) AS managers
FROM regions r
WINDOW ranking AS (ORDER BY amount DESC, sd_name)
