-- Marks under three policies and ask minus bid, missing sides as 0.
WITH q AS (
  SELECT request_id, quote_key, instrument_token, last_price, buy_quantity, sell_quantity,
         coalesce(depth.buy[1].price, 0.0) AS b, coalesce(depth.sell[1].price, 0.0) AS a
  FROM (SELECT DISTINCT * FROM quote_snaps)
)
SELECT request_id, quote_key, instrument_token,
       (b + a) * 0.5 AS mid,
       CASE WHEN (b + a) * 0.5 = 0 THEN last_price ELSE (b + a) * 0.5 END AS mid_or_last,
       CASE WHEN buy_quantity > 0 AND sell_quantity > 0 THEN (b + a) * 0.5 ELSE last_price END AS two_sided,
       a - b AS spread
FROM q
