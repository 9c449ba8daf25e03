-- Every account day with a derivative fill, classified by its number of ratio spread matches.
WITH dd AS (
  SELECT * FROM fills
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY export_file, row_no) = 1
), sf AS (
  SELECT *, CAST(trunc(quantity) AS INTEGER) * CASE WHEN trade_type = 'sell' THEN -1 ELSE 1 END AS qty
  FROM dd WHERE segment = 'FO'
), n AS (
  SELECT account_id, trade_date, symbol, CAST(sum(qty) AS INTEGER) AS qty,
         avg(CAST(price AS DECIMAL(18,4))) AS price, first(expiry ORDER BY export_file, row_no) AS expiry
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
  SELECT n.*, k.m.u AS underlying FROM n JOIN k USING (symbol) WHERE k.ok AND k.m.typ = 'CE'
), mt AS (
  SELECT l.account_id, l.trade_date, l.symbol AS long_symbol, sh.symbol AS short_symbol, l.qty AS long_qty, sh.qty AS short_qty,
         CAST(l.price AS DOUBLE) AS long_price, CAST(sh.price AS DOUBLE) AS short_price
  FROM c l JOIN c sh
    ON l.account_id = sh.account_id AND l.trade_date = sh.trade_date AND l.underlying = sh.underlying
   AND l.expiry = sh.expiry AND l.qty = -2 * sh.qty
  WHERE l.qty > 0 AND l.price > sh.price
)
, days AS (
  SELECT DISTINCT account_id, trade_date FROM fills WHERE segment = 'FO'
)
SELECT account_id, trade_date, CAST(count(mt.long_symbol) AS INTEGER) AS matches,
       CASE count(mt.long_symbol) WHEN 0 THEN 'none' WHEN 1 THEN 'booked' ELSE 'ambiguous' END AS status
FROM days LEFT JOIN mt USING (account_id, trade_date)
GROUP BY account_id, trade_date
