-- Per underlying, the unexpired future with the earliest expiry (a shared expiry gives no
-- row) and its mid-or-last mark at the latest quote poll time.
WITH p AS (SELECT max(fetched_at) AS as_of FROM quote_snaps),
f AS (
  SELECT DISTINCT instrument_token, name, expiry FROM instruments, p
  WHERE instrument_type = 'FUT' AND expiry >= CAST(p.as_of AS DATE)
), first_expiry AS (
  SELECT name, min(expiry) AS expiry FROM f GROUP BY name
), front AS (
  SELECT name AS underlying, min(instrument_token) AS instrument_token, expiry
  FROM f JOIN first_expiry USING (name, expiry) GROUP BY name, expiry HAVING count(*) = 1
), q AS (
  SELECT quote_snaps.* FROM quote_snaps, p WHERE fetched_at <= p.as_of
  QUALIFY row_number() OVER (PARTITION BY instrument_token ORDER BY fetched_at DESC, request_id DESC, last_price DESC NULLS LAST, quote_key DESC, buy_quantity DESC, sell_quantity DESC, depth.buy[1].price DESC NULLS LAST, depth.sell[1].price DESC NULLS LAST) = 1
), mk AS (
  SELECT instrument_token, (coalesce(depth.buy[1].price, 0) + coalesce(depth.sell[1].price, 0)) * 0.5 AS mid, last_price FROM q
)
SELECT underlying, instrument_token, expiry, CASE WHEN mid = 0 THEN last_price ELSE mid END AS mark
FROM front LEFT JOIN mk USING (instrument_token)
