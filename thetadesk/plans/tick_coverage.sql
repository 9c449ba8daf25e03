-- Arrivals and longest silence per trading day and subscribed token, 09:15 to 15:45.
WITH w AS (SELECT DISTINCT upper(trim(symbol, E' \t\n\r')) AS s FROM watchlist),
u AS (
  SELECT DISTINCT instrument_token FROM instruments
  WHERE tradingsymbol IN ('NIFTY 50', 'NIFTY BANK')
     OR (segment = 'NSE' AND instrument_type = 'EQ' AND tradingsymbol IN (SELECT s FROM w WHERE s <> ''))
), t AS (
  SELECT DISTINCT CAST(received_at AS DATE) AS date, instrument_token, received_at AS seen FROM ticks
  WHERE CAST(received_at AS TIME) BETWEEN TIME '09:15:00' AND TIME '15:45:00'
), grid AS (SELECT date, instrument_token FROM (SELECT DISTINCT date FROM t), u),
marks AS (
  SELECT date, instrument_token, seen FROM t SEMI JOIN u USING (instrument_token)
  UNION ALL SELECT date, instrument_token, date + TIME '09:15:00' FROM grid
  UNION ALL SELECT date, instrument_token, date + TIME '15:45:00' FROM grid
), gaps AS (
  SELECT date, instrument_token, seen AS since, lead(seen) OVER (PARTITION BY date, instrument_token ORDER BY seen) AS until FROM marks
), longest AS (
  SELECT * FROM gaps WHERE until IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date, instrument_token ORDER BY until - since DESC, since) = 1
)
SELECT date, instrument_token, count(t.seen) AS arrivals, min(t.seen) AS first_at, max(t.seen) AS last_at,
       any_value(since) AS silence_from, any_value(date_diff('microsecond', since, until)) // 1000000 AS silence_seconds
FROM grid JOIN longest USING (date, instrument_token) LEFT JOIN t USING (date, instrument_token)
GROUP BY date, instrument_token
