-- Limit prices of orders that are OPEN at the latest poll time, from the latest quote of their
-- contract: buys at floor(10 x (0.7 bid + 0.3 ask)) / 10, or at floor(10 x mid) / 10 when placed
-- anew, sells at the ask.
WITH v AS (SELECT max(fetched_at) AS as_of FROM quote_snaps),
ev AS (
  SELECT account_id, order_id, event_id, order_timestamp, tradingsymbol,
         CASE upper(trim(transaction_type)) WHEN 'B' THEN 'BUY' WHEN 'S' THEN 'SELL' ELSE upper(trim(transaction_type)) END AS side,
         upper(trim(status)) AS status
  FROM (SELECT * FROM order_events UNION ALL BY NAME SELECT * FROM resting_orders), v WHERE order_timestamp <= v.as_of
), cur AS (
  SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY account_id, order_id ORDER BY order_timestamp DESC, event_id DESC) = 1
), q AS (
  SELECT quote_snaps.* FROM quote_snaps, v WHERE fetched_at <= v.as_of
  QUALIFY row_number() OVER (PARTITION BY instrument_token ORDER BY fetched_at DESC, request_id DESC, last_price DESC NULLS LAST, quote_key DESC, buy_quantity DESC, sell_quantity DESC, depth.buy[1].price DESC NULLS LAST, depth.sell[1].price DESC NULLS LAST) = 1
), chain AS (
  SELECT m.tradingsymbol, min_by(q.depth.buy[1].price, q.instrument_token) AS bid, min_by(q.depth.sell[1].price, q.instrument_token) AS ask
  FROM q JOIN (SELECT DISTINCT instrument_token, tradingsymbol FROM instruments WHERE exchange = 'NFO') m USING (instrument_token)
  GROUP BY m.tradingsymbol
)
SELECT cur.account_id, cur.order_id, cur.side,
       CASE WHEN cur.side = 'BUY' THEN CAST(floor((CAST(chain.bid AS DECIMAL(18,4)) * 0.7 + CAST(chain.ask AS DECIMAL(18,4)) * 0.3) * 10) / 10 AS DOUBLE)
            WHEN cur.side = 'SELL' THEN chain.ask END AS limit_price,
       CASE WHEN cur.side = 'BUY' THEN CAST(floor((CAST(chain.bid AS DECIMAL(18,4)) + CAST(chain.ask AS DECIMAL(18,4))) * 5) / 10 AS DOUBLE)
            WHEN cur.side = 'SELL' THEN chain.ask END AS new_price
FROM cur LEFT JOIN chain USING (tradingsymbol) WHERE cur.status = 'OPEN'
