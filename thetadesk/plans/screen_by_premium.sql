-- Calls of index underlyings with a spot and a front future, 10 to 30 days out, whose
-- mid-or-last mark at the latest poll time lies in the buy or sell premium band.
WITH p AS (SELECT max(fetched_at) AS as_of FROM quote_snaps),
q AS (
  SELECT quote_snaps.* FROM quote_snaps, p WHERE fetched_at <= p.as_of
  QUALIFY row_number() OVER (PARTITION BY instrument_token ORDER BY fetched_at DESC, request_id DESC, last_price DESC NULLS LAST, quote_key DESC, buy_quantity DESC, sell_quantity DESC, depth.buy[1].price DESC NULLS LAST, depth.sell[1].price DESC NULLS LAST) = 1
), idx AS (
  SELECT DISTINCT instrument_token, CASE tradingsymbol WHEN 'NIFTY 50' THEN 'NIFTY' ELSE 'BANKNIFTY' END AS underlying
  FROM instruments WHERE tradingsymbol IN ('NIFTY 50', 'NIFTY BANK')
), spots AS (
  SELECT underlying, max_by(q.last_price, idx.instrument_token) AS spot
  FROM idx JOIN q USING (instrument_token) WHERE q.last_price IS NOT NULL GROUP BY underlying
), bands AS (
  SELECT underlying,
         CAST(trunc(CAST(spot AS DECIMAL(18,4)) * 0.6 / 17) AS BIGINT) AS buy_min, CAST(trunc(CAST(spot AS DECIMAL(18,4)) * 0.9 / 17) AS BIGINT) AS buy_max,
         CAST(trunc(CAST(spot AS DECIMAL(18,4)) * 0.1 / 17) AS BIGINT) AS sell_min, CAST(trunc(CAST(spot AS DECIMAL(18,4)) * 0.2 / 17) AS BIGINT) AS sell_max
  FROM spots
), f AS (
  SELECT DISTINCT instrument_token, name, expiry FROM instruments, p WHERE instrument_type = 'FUT' AND expiry >= CAST(p.as_of AS DATE)
), first_expiry AS (
  SELECT name, min(expiry) AS expiry FROM f GROUP BY name
), fronts AS (
  SELECT name AS underlying FROM f JOIN first_expiry USING (name, expiry) GROUP BY name, expiry HAVING count(*) = 1
), calls AS (
  SELECT DISTINCT o.instrument_token, o.tradingsymbol, o.name AS underlying, o.expiry, o.strike, o.lot_size
  FROM instruments o, p
  WHERE o.instrument_type = 'CE' AND o.expiry - CAST(p.as_of AS DATE) BETWEEN 10 AND 30
), s0 AS (
  SELECT c.*, b.buy_min, b.buy_max, b.sell_min, b.sell_max, q.depth.buy[1].price AS bid, q.depth.sell[1].price AS ask, q.last_price,
         (coalesce(q.depth.buy[1].price, 0) + coalesce(q.depth.sell[1].price, 0)) * 0.5 AS mid
  FROM calls c JOIN bands b USING (underlying) JOIN q USING (instrument_token)
  WHERE c.underlying IN (SELECT underlying FROM fronts)
), s1 AS (
  SELECT *, CASE WHEN mid = 0 THEN last_price ELSE mid END AS mark, coalesce(ask, 0) - coalesce(bid, 0) AS spread FROM s0
), screened AS (
  SELECT *, coalesce(mark BETWEEN buy_min AND buy_max, false) AS is_buy, coalesce(mark BETWEEN sell_min AND sell_max, false) AS is_sell
  FROM s1
)
SELECT instrument_token, expiry, strike, mark, spread, is_buy, is_sell FROM screened WHERE is_buy OR is_sell
