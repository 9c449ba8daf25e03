-- Basket legs as market orders against the book at the basket's creation: what the levels before
-- a level hold decides how much of it is taken.
WITH legs AS (
  SELECT basket_id, underlying, expiry, created_at, pos, legs[pos].key AS key, legs[pos].lots AS lots
  FROM (SELECT *, unnest(range(1, len(legs) + 1)) AS pos FROM baskets)
), oc AS (
  SELECT name, expiry, CAST(strike AS BIGINT) || instrument_type AS key, strike, instrument_type, min(instrument_token) AS token, min_by(lot_size, instrument_token) AS lot_size
  FROM instruments WHERE instrument_type IN ('CE', 'PE') GROUP BY ALL
), o AS (
  SELECT basket_id, created_at, token, lots, lot_size * abs(lots) AS quantity,
         row_number() OVER (PARTITION BY basket_id ORDER BY instrument_type, lots DESC, strike, pos) AS leg_no
  FROM legs JOIN oc ON oc.name = underlying AND oc.expiry = legs.expiry AND oc.key = legs.key WHERE lots <> 0
), q AS (
  SELECT o.*, s.fetched_at, CASE WHEN lots > 0 THEN s.depth.sell ELSE s.depth.buy END AS book
  FROM o LEFT JOIN quote_snaps s ON s.instrument_token = token AND s.fetched_at <= created_at
  QUALIFY row_number() OVER (PARTITION BY basket_id, leg_no ORDER BY s.fetched_at DESC NULLS LAST, request_id DESC, last_price DESC NULLS LAST, quote_key DESC, buy_quantity DESC, sell_quantity DESC, depth.buy[1].price DESC NULLS LAST, depth.sell[1].price DESC NULLS LAST) = 1
), v AS (
  SELECT basket_id, leg_no, quantity, level.price AS price, level.quantity AS offered,
         coalesce(sum(level.quantity) OVER (PARTITION BY basket_id, leg_no ORDER BY sign(lots) * level.price, i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM (SELECT *, unnest(book) AS level, generate_subscripts(book, 1) AS i FROM q) WHERE level.price > 0 AND level.quantity > 0
), taken AS (
  SELECT basket_id, leg_no, sum(greatest(least(offered, quantity - before), 0)) AS filled, sum(greatest(least(offered, quantity - before), 0) * price) AS value
  FROM v GROUP BY ALL
)
SELECT basket_id, CAST(leg_no AS INTEGER) AS leg_no, token AS instrument_token, CASE WHEN lots > 0 THEN 'BUY' ELSE 'SELL' END AS side,
       CAST(quantity AS INTEGER) AS quantity, CAST(coalesce(filled, 0) AS BIGINT) AS filled, value / filled AS avg_price,
       coalesce(-sign(lots) * value, 0.0) AS cash, fetched_at AS quoted_at
FROM q LEFT JOIN taken USING (basket_id, leg_no)
