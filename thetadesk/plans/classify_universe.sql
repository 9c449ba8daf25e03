-- Role of every contract in the tick universe.
WITH w AS (SELECT DISTINCT upper(trim(symbol, E' \t\n\r')) AS s FROM watchlist),
m AS (SELECT * FROM instruments QUALIFY row_number() OVER (PARTITION BY instrument_token) = 1)
SELECT instrument_token, tradingsymbol,
  CASE WHEN tradingsymbol IN ('NIFTY 50', 'NIFTY BANK') THEN 'index'
       WHEN segment = 'NSE' AND instrument_type = 'EQ' AND tradingsymbol IN (SELECT s FROM w WHERE s <> '') THEN 'watch_equity'
       WHEN exchange = 'NFO' AND name IN ('NIFTY', 'BANKNIFTY') THEN 'index_derivative'
       WHEN exchange = 'NFO' THEN 'derivative'
       ELSE 'other' END AS class
FROM m
