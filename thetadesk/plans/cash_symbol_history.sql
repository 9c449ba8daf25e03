-- 5-minute bars of every watch-listed symbol that is exactly one NSE contract's name; one row
-- with NULL bar columns for symbols without a contract or without bars.
WITH s AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol FROM watchlist
), t AS (
  SELECT tradingsymbol AS symbol, min(instrument_token) AS instrument_token FROM instruments
  WHERE exchange = 'NSE' GROUP BY tradingsymbol HAVING count(DISTINCT instrument_token) = 1
), b AS (
  SELECT * FROM bars WHERE interval = '5minute'
  QUALIFY row_number() OVER (PARTITION BY instrument_token, bar_ts ORDER BY fetch_id) = 1
)
SELECT s.symbol, t.instrument_token, b.bar_ts, b.open, b.high, b.low, b.close, b.volume
FROM s LEFT JOIN t USING (symbol) LEFT JOIN b ON b.instrument_token = t.instrument_token WHERE s.symbol <> ''
