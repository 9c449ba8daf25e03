-- Per option contract and poll minute, the two-sided mark and quoted spread of the latest
-- distinct quote row (ties: higher request_id, higher mark, higher spread).
WITH q AS (
  SELECT DISTINCT * FROM quote_snaps
), o AS (
  SELECT DISTINCT instrument_token FROM instruments WHERE instrument_type IN ('CE', 'PE')
), m AS (
  SELECT instrument_token, request_id, fetched_at, date_trunc('minute', fetched_at) AS minute,
         CASE WHEN buy_quantity > 0 AND sell_quantity > 0 THEN (coalesce(depth.buy[1].price, 0) + coalesce(depth.sell[1].price, 0)) * 0.5 ELSE last_price END AS mark,
         coalesce(depth.sell[1].price, 0) - coalesce(depth.buy[1].price, 0) AS spread
  FROM q WHERE instrument_token IN (SELECT instrument_token FROM o)
)
SELECT instrument_token, minute, mark, spread FROM m
QUALIFY row_number() OVER (PARTITION BY instrument_token, minute ORDER BY fetched_at DESC, request_id DESC, mark DESC NULLS LAST, spread DESC) = 1
