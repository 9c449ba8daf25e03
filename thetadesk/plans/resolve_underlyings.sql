-- Each NFO name mapped to its single NSE token: by its own symbol, else through its aliases.
WITH names AS (SELECT DISTINCT name FROM instruments WHERE exchange = 'NFO'),
nse AS (SELECT DISTINCT instrument_token, tradingsymbol FROM instruments WHERE exchange = 'NSE'),
aliases(name, alias) AS (VALUES ('NIFTY', 'NIFTY 50'), ('NIFTY', 'NIFTY50'), ('BANKNIFTY', 'NIFTY BANK'), ('BANKNIFTY', 'NIFTYBANK')),
direct AS (
  SELECT n.name, count(DISTINCT nse.instrument_token) AS c, min(nse.instrument_token) AS tok
  FROM names n JOIN nse ON nse.tradingsymbol = n.name GROUP BY n.name
), via AS (
  SELECT a.name, count(DISTINCT nse.instrument_token) AS c, min(nse.instrument_token) AS tok
  FROM aliases a JOIN nse ON nse.tradingsymbol = a.alias GROUP BY a.name
)
SELECT n.name AS underlying,
       CASE WHEN d.c IS NOT NULL THEN CASE WHEN d.c = 1 THEN d.tok END
            WHEN v.c = 1 THEN v.tok END AS token
FROM names n LEFT JOIN direct d USING (name) LEFT JOIN via v USING (name)
