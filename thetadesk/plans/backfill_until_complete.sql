-- Gaps left after backfilling until nothing more can be served. The first round serves every
-- stored bar of each request's span, so later rounds add nothing and the remaining gaps are
-- the coverage gaps against the fetched bars.
WITH e AS (
  SELECT request_id, instrument_token, interval,
         CASE WHEN interval = 'day' THEN CAST(from_date AS TIMESTAMP) ELSE CAST(from_date AS TIMESTAMP) + INTERVAL 9 HOUR + INTERVAL 15 MINUTE END AS ef,
         CASE WHEN interval = 'day' THEN CAST(to_date AS TIMESTAMP) ELSE CAST(to_date AS TIMESTAMP) + INTERVAL 15 HOUR + INTERVAL 25 MINUTE END AS el,
         CASE WHEN interval = 'day' THEN INTERVAL 1 DAY ELSE INTERVAL 5 MINUTE END AS step
  FROM bar_requests WHERE from_date <= to_date AND interval IN ('day', '5minute')
), c AS (
  SELECT e.request_id, min(b.bar_ts) AS first, max(b.bar_ts) AS last
  FROM e JOIN bars b ON b.instrument_token = e.instrument_token AND b.interval = e.interval AND b.bar_ts BETWEEN e.ef AND e.el
  GROUP BY e.request_id
), g AS (
  SELECT e.request_id, e.ef, e.el, e.step, c.first, c.last FROM e LEFT JOIN c USING (request_id)
)
SELECT request_id, 'all' AS part, ef AS gap_from, el AS gap_to FROM g WHERE first IS NULL
UNION ALL
SELECT request_id, 'head', ef, first - step FROM g WHERE first > ef
UNION ALL
SELECT request_id, 'tail', last + step, el FROM g WHERE last < el
