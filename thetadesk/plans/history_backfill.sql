-- Bars covered by at least one valid request, one per timestamp (daily: highest fetch_id,
-- 5-minute: lowest), with oi only where a covering request asked for it.
WITH dates AS (
  SELECT instrument_token, interval, oi, CAST(unnest(generate_series(from_date, to_date, INTERVAL 1 DAY)) AS DATE) AS d
  FROM bar_requests WHERE from_date <= to_date
), w AS (
  SELECT instrument_token, interval, d, bool_or(oi) AS want_oi FROM dates GROUP BY instrument_token, interval, d
), b AS (
  SELECT bars.*, w.want_oi FROM bars
  JOIN w ON bars.instrument_token = w.instrument_token AND bars.interval = w.interval AND CAST(bars.bar_ts AS DATE) = w.d
), m AS (
  SELECT * FROM b
  QUALIFY row_number() OVER (PARTITION BY instrument_token, interval, bar_ts
                             ORDER BY CASE WHEN interval = 'day' THEN -fetch_id ELSE fetch_id END) = 1
)
SELECT instrument_token, interval, bar_ts, open, high, low, close, volume, CASE WHEN want_oi THEN oi END AS oi FROM m
