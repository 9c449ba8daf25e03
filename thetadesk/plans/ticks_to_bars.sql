-- Minute, 5-minute, hourly (from 09:15) and daily OHLC bars of de-duplicated ticks whose
-- exchange time lies within 09:15:00-15:30:00.
WITH t AS (
  SELECT DISTINCT * FROM ticks
  WHERE exchange_timestamp IS NOT NULL
    AND CAST(exchange_timestamp AS TIME) BETWEEN TIME '09:15:00' AND TIME '15:30:00'
), k AS (
  SELECT instrument_token, batch_file, last_price, exchange_timestamp,
         epoch_us(exchange_timestamp - CAST(CAST(exchange_timestamp AS DATE) AS TIMESTAMP)) - 33300000000 AS off_us,
         CAST(CAST(exchange_timestamp AS DATE) AS TIMESTAMP) AS day_start
  FROM t
), x AS (
  SELECT *, 'minute' AS interval, date_trunc('minute', exchange_timestamp) AS bar_start FROM k
  UNION ALL
  SELECT *, '5minute', day_start + to_microseconds(33300000000 + CAST(floor(off_us / 300000000) AS BIGINT) * 300000000) FROM k
  UNION ALL
  SELECT *, '60minute', day_start + to_microseconds(33300000000 + CAST(floor(off_us / 3600000000) AS BIGINT) * 3600000000) FROM k
  UNION ALL
  SELECT *, 'day', day_start FROM k
)
SELECT instrument_token, interval, bar_start,
       first(last_price ORDER BY exchange_timestamp, batch_file, last_price DESC) AS open,
       max(last_price) AS high, min(last_price) AS low,
       first(last_price ORDER BY exchange_timestamp DESC, batch_file, last_price DESC) AS close,
       count(*) AS ticks
FROM x GROUP BY instrument_token, interval, bar_start
