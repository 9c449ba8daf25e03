-- Index options whose strike lies within 10% of the index spot at the latest poll time.
WITH p AS (SELECT max(fetched_at) AS as_of FROM quote_snaps),
idx AS (
  SELECT DISTINCT instrument_token, CASE tradingsymbol WHEN 'NIFTY 50' THEN 'NIFTY' ELSE 'BANKNIFTY' END AS underlying
  FROM instruments WHERE tradingsymbol IN ('NIFTY 50', 'NIFTY BANK')
), q AS (
  SELECT quote_snaps.* FROM quote_snaps, p WHERE fetched_at <= p.as_of
  QUALIFY row_number() OVER (PARTITION BY instrument_token ORDER BY fetched_at DESC, request_id DESC, last_price DESC NULLS LAST, quote_key DESC, buy_quantity DESC, sell_quantity DESC, depth.buy[1].price DESC NULLS LAST, depth.sell[1].price DESC NULLS LAST) = 1
), spots AS (
  SELECT underlying, max_by(q.last_price, idx.instrument_token) AS spot
  FROM idx JOIN q USING (instrument_token) WHERE q.last_price IS NOT NULL GROUP BY underlying
), o AS (
  SELECT DISTINCT instrument_token, name, strike FROM instruments WHERE instrument_type IN ('CE', 'PE')
)
SELECT o.instrument_token, spots.underlying, o.strike, spots.spot
FROM o JOIN spots ON o.name = spots.underlying
WHERE CAST(o.strike AS DECIMAL(18,4)) BETWEEN CAST(spots.spot AS DECIMAL(18,4)) * 0.9 AND CAST(spots.spot AS DECIMAL(18,4)) * 1.1
