-- Master rows joined to their latest quote at or before the latest poll time (ties to the
-- higher request_id, then the higher last price).
WITH p AS (SELECT max(fetched_at) AS as_of FROM quote_snaps),
q AS (
  SELECT quote_snaps.* FROM quote_snaps, p WHERE fetched_at <= p.as_of
  QUALIFY row_number() OVER (PARTITION BY instrument_token ORDER BY fetched_at DESC, request_id DESC, last_price DESC NULLS LAST, quote_key DESC, buy_quantity DESC, sell_quantity DESC, depth.buy[1].price DESC NULLS LAST, depth.sell[1].price DESC NULLS LAST) = 1
), m AS (SELECT DISTINCT instrument_token, tradingsymbol FROM instruments)
SELECT q.instrument_token, m.tradingsymbol, q.fetched_at, q.last_price,
       q.depth.buy[1].price AS bid, q.depth.sell[1].price AS ask, q.buy_quantity, q.sell_quantity
FROM q JOIN m USING (instrument_token)
