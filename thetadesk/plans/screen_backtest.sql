-- For every day with quotes, the pairs of tightest buy and sell candidates at 15:00, their cost
-- at the marks of that time and their value on the settlement close of their expiry.
WITH days AS (
  SELECT DISTINCT CAST(fetched_at AS DATE) AS date, date_trunc('day', fetched_at) + INTERVAL 15 HOUR AS at FROM quote_snaps
), q AS (
  SELECT days.date, quote_snaps.* FROM days JOIN quote_snaps ON fetched_at <= days.at
  QUALIFY row_number() OVER (PARTITION BY days.date, instrument_token ORDER BY fetched_at DESC, request_id DESC, last_price DESC NULLS LAST, quote_key DESC, buy_quantity DESC, sell_quantity DESC, depth.buy[1].price DESC NULLS LAST, depth.sell[1].price DESC NULLS LAST) = 1
), idx AS (
  SELECT DISTINCT instrument_token, CASE tradingsymbol WHEN 'NIFTY 50' THEN 'NIFTY' ELSE 'BANKNIFTY' END AS underlying
  FROM instruments WHERE tradingsymbol IN ('NIFTY 50', 'NIFTY BANK')
), spots AS (
  SELECT date, underlying, CAST(max_by(q.last_price, idx.instrument_token) AS DECIMAL(18,4)) AS spot
  FROM idx JOIN q USING (instrument_token) WHERE q.last_price IS NOT NULL GROUP BY date, underlying
), f AS (
  SELECT DISTINCT days.date, instrument_token, name, expiry FROM instruments JOIN days ON expiry >= days.date WHERE instrument_type = 'FUT'
), fronts AS (
  SELECT date, name AS underlying FROM f
  JOIN (SELECT date, name, min(expiry) AS expiry FROM f GROUP BY date, name) USING (date, name, expiry)
  GROUP BY date, name, expiry HAVING count(*) = 1
), calls AS (
  SELECT DISTINCT instrument_token, name AS underlying, expiry, strike, lot_size FROM instruments WHERE instrument_type = 'CE'
), marked AS (
  SELECT q.date, c.*, s.spot, coalesce(q.depth.sell[1].price, 0) - coalesce(q.depth.buy[1].price, 0) AS spread,
         CASE WHEN coalesce(q.depth.buy[1].price, 0) + coalesce(q.depth.sell[1].price, 0) = 0 THEN q.last_price
              ELSE (coalesce(q.depth.buy[1].price, 0) + coalesce(q.depth.sell[1].price, 0)) * 0.5 END AS mark
  FROM calls c JOIN q USING (instrument_token) JOIN spots s USING (date, underlying) JOIN fronts USING (date, underlying)
  WHERE c.expiry - q.date BETWEEN 10 AND 30
), tight AS (SELECT * FROM marked WHERE spread > 0),
buys AS (
  SELECT * FROM tight WHERE mark BETWEEN trunc(spot * 0.6 / 17) AND trunc(spot * 0.9 / 17)
  QUALIFY row_number() OVER (PARTITION BY date, underlying ORDER BY spread, expiry, instrument_token) <= 3
), sells AS (
  SELECT * FROM tight WHERE mark BETWEEN trunc(spot * 0.1 / 17) AND trunc(spot * 0.2 / 17)
), pairs AS (
  SELECT b.date, b.underlying, b.expiry, b.instrument_token AS buy_token, s.instrument_token AS sell_token, b.lot_size AS lot,
         b.mark AS buy_mark, s.mark AS sell_mark, b.strike AS buy_strike, s.strike AS sell_strike
  FROM buys b JOIN sells s ON s.date = b.date AND s.underlying = b.underlying AND s.expiry = b.expiry AND s.instrument_token <> b.instrument_token
), nse AS (SELECT DISTINCT instrument_token, tradingsymbol FROM instruments WHERE exchange = 'NSE'),
aliases(name, alias) AS (VALUES ('NIFTY', 'NIFTY 50'), ('NIFTY', 'NIFTY50'), ('BANKNIFTY', 'NIFTY BANK'), ('BANKNIFTY', 'NIFTYBANK')),
direct AS (
  SELECT u.underlying AS name, count(DISTINCT nse.instrument_token) AS c, min(nse.instrument_token) AS tok
  FROM (SELECT DISTINCT underlying FROM pairs) u JOIN nse ON nse.tradingsymbol = u.underlying GROUP BY u.underlying
), via AS (
  SELECT a.name, count(DISTINCT nse.instrument_token) AS c, min(nse.instrument_token) AS tok
  FROM aliases a JOIN nse ON nse.tradingsymbol = a.alias GROUP BY a.name
), utok AS (
  SELECT u.underlying, CASE WHEN d.c IS NOT NULL THEN CASE WHEN d.c = 1 THEN d.tok END WHEN v.c = 1 THEN v.tok END AS token
  FROM (SELECT DISTINCT underlying FROM pairs) u LEFT JOIN direct d ON d.name = u.underlying LEFT JOIN via v ON v.name = u.underlying
), daily AS (
  SELECT instrument_token, CAST(bar_ts AS DATE) AS bar_date, max_by(close, fetch_id) AS close
  FROM bars WHERE interval = 'day' GROUP BY instrument_token, CAST(bar_ts AS DATE)
), closes AS (
  SELECT l.underlying, l.expiry, max_by(d.close, d.bar_date) AS close
  FROM (SELECT DISTINCT underlying, expiry FROM pairs) l JOIN utok USING (underlying)
  JOIN daily d ON d.instrument_token = utok.token AND d.bar_date BETWEEN l.expiry - 1 AND l.expiry
  GROUP BY l.underlying, l.expiry
), valued AS (
  SELECT pairs.*, lot * (2 * buy_mark - sell_mark) AS entry_cost, lot * (2 * greatest(close - buy_strike, 0) - greatest(close - sell_strike, 0)) AS value, close
  FROM pairs LEFT JOIN closes USING (underlying, expiry)
)
SELECT date, underlying, expiry, buy_token, sell_token, entry_cost, CASE WHEN close IS NOT NULL THEN value END AS exit_value,
       CASE WHEN close IS NOT NULL THEN value - entry_cost END AS pnl
FROM valued
