-- Open quantity of every account and option contract in the exported ledger, among the broker's
-- positions and by the trade exports at the latest quote poll time.
WITH v AS (SELECT max(fetched_at) AS as_of FROM quote_snaps), pos_rows AS (
  SELECT account_id, row_no, cells,
         list_position(list_transform(cells, lambda x: coalesce(trim(x), '') = ''), true) AS blank
  FROM ledger_rows WHERE sheet = 'positions' AND row_no >= 2
), pos_cut AS (
  SELECT account_id, row_no, CASE WHEN blank > 0 THEN cells[1:blank - 1] ELSE cells END AS c FROM pos_rows
), g AS (
  SELECT account_id, row_no, c[1] AS label, CAST(CAST(trunc(TRY_CAST(trim(c[2]) AS DECIMAL(20,4))) AS BIGINT) AS INTEGER) AS qty, CASE WHEN regexp_matches(trim(c[3]), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(trim(c[3]) AS TIMESTAMP) END AS entry_ts,
         TRY_CAST(trim(c[4]) AS DOUBLE) AS entry_price, TRY_CAST(trim(c[5]) AS DOUBLE) AS current_price,
         CAST(CAST(trunc(TRY_CAST(trim(c[6]) AS DECIMAL(20,4))) AS BIGINT) AS INTEGER) AS spread_number
  FROM pos_cut WHERE len(c) >= 4
), dl0 AS (
  SELECT g.*, CASE WHEN regexp_matches(trim(label), '^(.+) ([0-9]{2}) ([A-Za-z]{3}) ([0-9]{4}) ([0-9]+)(CE|PE)$') THEN
    CAST(try_strptime(regexp_extract(trim(label), '^(.+) ([0-9]{2}) ([A-Za-z]{3}) ([0-9]{4}) ([0-9]+)(CE|PE)$', 2) || '-' || regexp_extract(trim(label), '^(.+) ([0-9]{2}) ([A-Za-z]{3}) ([0-9]{4}) ([0-9]+)(CE|PE)$', 3) || '-' ||
                      regexp_extract(trim(label), '^(.+) ([0-9]{2}) ([A-Za-z]{3}) ([0-9]{4}) ([0-9]+)(CE|PE)$', 4), '%d-%b-%Y') AS DATE) END AS d_expiry,
         TRY_CAST(regexp_extract(trim(label), '^(.+) ([0-9]{2}) ([A-Za-z]{3}) ([0-9]{4}) ([0-9]+)(CE|PE)$', 5) AS INTEGER) AS d_strike
  FROM g
), dl AS (
  SELECT dl0.*,
         CASE WHEN d_expiry IS NOT NULL AND d_strike IS NOT NULL THEN regexp_extract(trim(label), '^(.+) ([0-9]{2}) ([A-Za-z]{3}) ([0-9]{4}) ([0-9]+)(CE|PE)$', 1) END AS underlying,
         CASE WHEN d_strike IS NOT NULL THEN d_expiry END AS expiry,
         CASE WHEN d_expiry IS NOT NULL THEN d_strike END AS strike,
         CASE WHEN d_expiry IS NOT NULL AND d_strike IS NOT NULL THEN regexp_extract(trim(label), '^(.+) ([0-9]{2}) ([A-Za-z]{3}) ([0-9]{4}) ([0-9]+)(CE|PE)$', 6) END AS opt_type
  FROM dl0
), snap AS (
  SELECT account_snapshots.* FROM account_snapshots, v WHERE fetched_at <= v.as_of
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
), broker AS (
  SELECT account_id, p.tradingsymbol AS symbol, p.quantity AS qty FROM (SELECT account_id, unnest(net) AS p FROM snap)
), dd AS (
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
), by_symbol AS (
  SELECT account_id, symbol, 0 AS ledger_qty, qty AS broker_qty, 0 AS fills_qty FROM broker
  UNION ALL SELECT account_id, symbol, 0, 0, qty FROM n, v WHERE trade_date <= CAST(v.as_of AS DATE)
), s AS (
  SELECT DISTINCT symbol FROM by_symbol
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
), books AS (
  SELECT account_id, underlying, expiry, strike, opt_type, qty AS ledger_qty, 0 AS broker_qty, 0 AS fills_qty FROM dl, v WHERE entry_ts <= v.as_of
  UNION ALL
  SELECT account_id, k.m.u, k.expiry, TRY_CAST(k.m.k AS INTEGER), k.m.typ, ledger_qty, broker_qty, fills_qty FROM by_symbol JOIN k USING (symbol) WHERE k.ok
), total AS (
  SELECT account_id, underlying, expiry, strike, opt_type, CAST(coalesce(sum(ledger_qty), 0) AS BIGINT) AS ledger_qty,
         CAST(coalesce(sum(broker_qty), 0) AS BIGINT) AS broker_qty, CAST(coalesce(sum(fills_qty), 0) AS BIGINT) AS fills_qty
  FROM books, v WHERE v.as_of < CAST(expiry AS TIMESTAMP) + INTERVAL 15 HOUR + INTERVAL 30 MINUTE
  GROUP BY account_id, underlying, expiry, strike, opt_type
)
SELECT *, ledger_qty = broker_qty AND broker_qty = fills_qty AS agrees FROM total WHERE ledger_qty <> 0 OR broker_qty <> 0 OR fills_qty <> 0
