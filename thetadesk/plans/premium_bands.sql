-- Buy and sell premium bands from the index spot at the latest quote poll time.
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
)
SELECT underlying, spot,
       CAST(trunc(CAST(spot AS DECIMAL(18,4)) * 0.6 / 17) AS BIGINT) AS buy_min,
       CAST(trunc(CAST(spot AS DECIMAL(18,4)) * 0.9 / 17) AS BIGINT) AS buy_max,
       CAST(trunc(CAST(spot AS DECIMAL(18,4)) * 0.1 / 17) AS BIGINT) AS sell_min,
       CAST(trunc(CAST(spot AS DECIMAL(18,4)) * 0.2 / 17) AS BIGINT) AS sell_max
FROM spots
