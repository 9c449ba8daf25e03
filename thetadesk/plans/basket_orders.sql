-- Valid basket legs as ordered market orders: calls before puts, signed lots descending,
-- then strike ascending; quantity = lot size x |lots|.
WITH l AS (
  SELECT basket_id, underlying, expiry, pos, legs[pos].key AS key, legs[pos].lots AS lots
  FROM (SELECT *, unnest(range(1, len(legs) + 1)) AS pos FROM baskets)
), k AS (
  SELECT *, coalesce(regexp_matches(key, '^([0-9]+)(CE|PE)$'), false) AS ok_key FROM l
), c AS (
  SELECT *, CASE WHEN ok_key THEN TRY_CAST(regexp_extract(key, '^([0-9]+)(CE|PE)$', 1) AS DOUBLE) END AS strike,
            CASE WHEN ok_key THEN regexp_extract(key, '^([0-9]+)(CE|PE)$', 2) END AS opt_type
  FROM k
), oc AS (
  SELECT name, expiry, strike, instrument_type, min(instrument_token) AS token, min_by(lot_size, instrument_token) AS lot_size
  FROM (SELECT DISTINCT instrument_token, name, expiry, strike, instrument_type, lot_size FROM instruments WHERE instrument_type IN ('CE', 'PE'))
  GROUP BY name, expiry, strike, instrument_type
), v AS (
  SELECT c.*, oc.token, oc.lot_size FROM c
  JOIN oc ON oc.name = c.underlying AND oc.expiry = c.expiry AND oc.strike = c.strike AND oc.instrument_type = c.opt_type
  WHERE c.ok_key AND coalesce(c.lots, 0) <> 0
)
SELECT basket_id,
       CAST(row_number() OVER (PARTITION BY basket_id ORDER BY CASE WHEN opt_type = 'CE' THEN 0 ELSE 1 END, lots DESC, strike, pos) AS INTEGER) AS leg_no,
       token AS instrument_token, CASE WHEN lots > 0 THEN 'BUY' ELSE 'SELL' END AS side, CAST(lot_size * abs(lots) AS INTEGER) AS quantity
FROM v
