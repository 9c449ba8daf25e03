-- Runs of expected bar times, between a series' first and last bar, at which it has no bar.
WITH series AS (
  SELECT DISTINCT instrument_token, interval, bar_ts FROM bars
), calendar AS (
  SELECT DISTINCT interval, bar_ts FROM bars
), spans AS (
  SELECT instrument_token, interval, min(bar_ts) AS lo, max(bar_ts) AS hi FROM series GROUP BY ALL
), expected AS (
  SELECT s.instrument_token, s.interval, c.bar_ts, row_number() OVER (PARTITION BY s.instrument_token, s.interval ORDER BY c.bar_ts) AS k
  FROM spans s JOIN calendar c ON c.interval = s.interval AND c.bar_ts BETWEEN s.lo AND s.hi
), missing AS (
  SELECT e.*, k - row_number() OVER (PARTITION BY instrument_token, interval ORDER BY bar_ts) AS run
  FROM expected e ANTI JOIN series USING (instrument_token, interval, bar_ts)
)
SELECT instrument_token, interval, min(bar_ts) AS hole_from, max(bar_ts) AS hole_to, count(*) AS missing
FROM missing GROUP BY instrument_token, interval, run
