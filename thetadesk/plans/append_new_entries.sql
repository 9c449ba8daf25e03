-- The spreads sheets' entries plus the booked spreads whose (account, label, entry time) is new.
WITH dd AS (
  SELECT * FROM fills
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY export_file, row_no) = 1
), sf AS (
  SELECT *, CAST(trunc(quantity) AS INTEGER) * CASE WHEN trade_type = 'sell' THEN -1 ELSE 1 END AS qty
  FROM dd WHERE segment = 'FO'
), n AS (
  SELECT account_id, trade_date, symbol, CAST(sum(qty) AS INTEGER) AS qty,
         avg(CAST(price AS DECIMAL(18,4))) AS price, first(expiry ORDER BY export_file, row_no) AS expiry,
         max(order_execution_time) AS last_exec
  FROM sf GROUP BY account_id, trade_date, symbol
), s AS (
  SELECT DISTINCT symbol FROM n
), p AS (
  SELECT symbol,
         regexp_extract(trim(symbol), '^(.+?)([0-9]{2})([1-9OND][0-9]{2}|[A-Z]{3})([0-9]+)(CE|PE)$', ['u', 'yy', 'code', 'k', 'typ']) AS m,
         regexp_matches(trim(symbol), '^(.+?)([0-9]{2})([1-9OND][0-9]{2}|[A-Z]{3})([0-9]+)(CE|PE)$') AS matched
  FROM s
), y AS (
  SELECT *, 2000 + TRY_CAST(m.yy AS INTEGER) AS yr,
         regexp_matches(m.code, '^[A-Z]{3}$') AS monthly,
         CASE substr(m.code, 1, 1) WHEN 'O' THEN 10 WHEN 'N' THEN 11 WHEN 'D' THEN 12 ELSE TRY_CAST(substr(m.code, 1, 1) AS INTEGER) END AS wm
  FROM p
), d AS (
  SELECT *,
         CAST(try_strptime('01-' || m.code || '-' || CAST(yr AS VARCHAR), '%d-%b-%Y') AS DATE) AS month_start,
         CAST(try_strptime(printf('%04d-%02d-%s', yr, wm, substr(m.code, 2, 2)), '%Y-%m-%d') AS DATE) AS weekly
  FROM y
), e AS (
  SELECT *,
         CASE WHEN monthly THEN last_day(month_start) - CAST((dayofweek(last_day(month_start)) - 4 + 7) % 7 AS INTEGER) ELSE weekly END AS expiry
  FROM d
), k AS (
  SELECT *, matched AND regexp_matches(m.u, '^[A-Z0-9&-]+$') AND expiry IS NOT NULL AND TRY_CAST(m.k AS INTEGER) IS NOT NULL AS ok FROM e
), c AS (
  SELECT n.*, k.m.u AS underlying, k.expiry AS c_expiry, TRY_CAST(k.m.k AS INTEGER) AS strike
  FROM n JOIN k USING (symbol) WHERE k.ok AND k.m.typ = 'CE'
), mt AS (
  SELECT l.account_id, l.trade_date, l.symbol AS long_symbol, sh.symbol AS short_symbol, l.qty AS long_qty, sh.qty AS short_qty,
         CAST(l.price AS DOUBLE) AS long_price, CAST(sh.price AS DOUBLE) AS short_price,
         l.price AS long_price_d, sh.price AS short_price_d, l.underlying, l.last_exec AS entry_ts,
         l.c_expiry AS long_expiry, l.strike AS long_strike, sh.c_expiry AS short_expiry, sh.strike AS short_strike
  FROM c l JOIN c sh
    ON l.account_id = sh.account_id AND l.trade_date = sh.trade_date AND l.underlying = sh.underlying
   AND l.expiry = sh.expiry AND l.qty = -2 * sh.qty
  WHERE l.qty > 0 AND l.price > sh.price
), booked AS (
  SELECT * FROM mt QUALIFY count(*) OVER (PARTITION BY account_id, trade_date) = 1
), ce AS (
  SELECT name, expiry, strike, min(instrument_token) AS token, min_by(lot_size, instrument_token) AS lot_size
  FROM (SELECT DISTINCT instrument_token, name, expiry, strike, lot_size FROM instruments WHERE instrument_type = 'CE')
  GROUP BY name, expiry, strike
), sp AS (
  SELECT b.*, ce.lot_size,
         b.underlying || ' ' || upper(strftime(b.long_expiry, '%d %b %Y')) || ' ' || CAST(b.long_strike AS VARCHAR) || 'CE' AS long_label,
         b.underlying || ' ' || upper(strftime(b.short_expiry, '%d %b %Y')) || ' ' || CAST(b.short_strike AS VARCHAR) || 'CE' AS short_label
  FROM booked b LEFT JOIN ce ON ce.name = b.underlying AND ce.expiry = b.long_expiry AND ce.strike = CAST(b.long_strike AS DOUBLE)
), numbered AS (
  SELECT *, long_label || ' - ' || short_label AS label,
         CAST(row_number() OVER (PARTITION BY account_id ORDER BY entry_ts, long_label || ' - ' || short_label) AS INTEGER) AS spread_number
  FROM sp
), legs AS (
  SELECT account_id, spread_number, underlying, long_expiry AS expiry, long_strike AS strike, long_qty AS qty, long_price AS entry_price FROM numbered
  UNION ALL
  SELECT account_id, spread_number, underlying, short_expiry, short_strike, short_qty, short_price FROM numbered
), v AS (SELECT max(fetched_at) AS as_of FROM quote_snaps),
q AS (
  SELECT quote_snaps.* FROM quote_snaps, v WHERE fetched_at <= v.as_of
  QUALIFY row_number() OVER (PARTITION BY instrument_token ORDER BY fetched_at DESC, request_id DESC, last_price DESC NULLS LAST, quote_key DESC, buy_quantity DESC, sell_quantity DESC, depth.buy[1].price DESC NULLS LAST, depth.sell[1].price DESC NULLS LAST) = 1
), marks AS (
  SELECT instrument_token,
         CASE WHEN buy_quantity > 0 AND sell_quantity > 0 THEN (coalesce(depth.buy[1].price, 0) + coalesce(depth.sell[1].price, 0)) * 0.5 ELSE last_price END AS mark
  FROM q
), nse AS (SELECT DISTINCT instrument_token, tradingsymbol FROM instruments WHERE exchange = 'NSE'),
aliases(name, alias) AS (VALUES ('NIFTY', 'NIFTY 50'), ('NIFTY', 'NIFTY50'), ('BANKNIFTY', 'NIFTY BANK'), ('BANKNIFTY', 'NIFTYBANK')),
direct AS (
  SELECT u.underlying AS name, count(DISTINCT nse.instrument_token) AS c, min(nse.instrument_token) AS tok
  FROM (SELECT DISTINCT underlying FROM legs) u JOIN nse ON nse.tradingsymbol = u.underlying GROUP BY u.underlying
), via AS (
  SELECT a.name, count(DISTINCT nse.instrument_token) AS c, min(nse.instrument_token) AS tok
  FROM aliases a JOIN nse ON nse.tradingsymbol = a.alias GROUP BY a.name
), utok AS (
  SELECT u.underlying, CASE WHEN d.c IS NOT NULL THEN CASE WHEN d.c = 1 THEN d.tok END WHEN v.c = 1 THEN v.tok END AS token
  FROM (SELECT DISTINCT underlying FROM legs) u LEFT JOIN direct d ON d.name = u.underlying LEFT JOIN via v ON v.name = u.underlying
), daily AS (
  SELECT instrument_token, CAST(bar_ts AS DATE) AS bar_date, max_by(close, fetch_id) AS close
  FROM bars WHERE interval = 'day' GROUP BY instrument_token, CAST(bar_ts AS DATE)
), closes AS (
  SELECT l.underlying, l.expiry, max_by(d.close, d.bar_date) AS close
  FROM (SELECT DISTINCT underlying, expiry FROM legs) l JOIN utok USING (underlying)
  JOIN daily d ON d.instrument_token = utok.token AND d.bar_date BETWEEN l.expiry - 1 AND l.expiry
  GROUP BY l.underlying, l.expiry
), valued AS (
  SELECT legs.*,
         CASE WHEN v.as_of >= CAST(legs.expiry AS TIMESTAMP) + INTERVAL 15 HOUR + INTERVAL 30 MINUTE
              THEN CASE WHEN closes.close IS NOT NULL THEN greatest(closes.close - legs.strike, 0) END ELSE marks.mark END AS price
  FROM legs CROSS JOIN v
  LEFT JOIN ce ON ce.name = legs.underlying AND ce.expiry = legs.expiry AND ce.strike = CAST(legs.strike AS DOUBLE)
  LEFT JOIN marks ON marks.instrument_token = ce.token
  LEFT JOIN closes ON closes.underlying = legs.underlying AND closes.expiry = legs.expiry
), pnl AS (
  SELECT account_id, spread_number,
         CASE WHEN count(price) = 2 THEN sum(qty * (price - entry_price)) END AS pnl
  FROM valued GROUP BY account_id, spread_number
), spr_rows AS (
  SELECT account_id, row_no, cells,
         list_position(list_transform(cells, lambda x: coalesce(trim(x), '') = ''), true) AS blank
  FROM ledger_rows WHERE sheet = 'spreads' AND row_no >= 3
), spr_cut AS (
  SELECT account_id, row_no, CASE WHEN blank > 0 THEN cells[1:blank - 1] ELSE cells END AS c FROM spr_rows
), have AS (
  SELECT DISTINCT account_id, c[1] AS label, CASE WHEN regexp_matches(trim(c[3]), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(trim(c[3]) AS TIMESTAMP) END AS entry_ts, CAST(CAST(trunc(TRY_CAST(trim(c[6]) AS DECIMAL(20,4))) AS BIGINT) AS INTEGER) AS spread_number
  FROM spr_cut WHERE len(c) >= 4
), newb AS (
  SELECT DISTINCT account_id, label, entry_ts FROM numbered
  EXCEPT SELECT account_id, label, entry_ts FROM have
), entries AS (
  SELECT DISTINCT account_id, label, entry_ts, false AS is_new FROM have
  UNION ALL
  SELECT account_id, label, entry_ts, true FROM newb
)
SELECT account_id, label, entry_ts, is_new FROM entries
