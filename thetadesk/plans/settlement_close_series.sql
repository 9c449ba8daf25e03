-- Daily closes of each underlying with expired holdings, from the day before its earliest
-- expired expiry to its latest.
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
), ex AS (
  SELECT DISTINCT label, underlying, expiry FROM dl, v WHERE expiry IS NOT NULL AND v.as_of >= CAST(expiry AS TIMESTAMP) + INTERVAL 15 HOUR + INTERVAL 30 MINUTE
), rng AS (
  SELECT underlying, min(expiry) AS lo, max(expiry) AS hi FROM ex GROUP BY underlying
), names AS (SELECT DISTINCT name FROM instruments WHERE exchange = 'NFO'),
nse AS (SELECT DISTINCT instrument_token, tradingsymbol FROM instruments WHERE exchange = 'NSE'),
aliases(name, alias) AS (VALUES ('NIFTY', 'NIFTY 50'), ('NIFTY', 'NIFTY50'), ('BANKNIFTY', 'NIFTY BANK'), ('BANKNIFTY', 'NIFTYBANK')),
direct AS (
  SELECT n.name, count(DISTINCT nse.instrument_token) AS c, min(nse.instrument_token) AS tok
  FROM names n JOIN nse ON nse.tradingsymbol = n.name GROUP BY n.name
), via AS (
  SELECT a.name, count(DISTINCT nse.instrument_token) AS c, min(nse.instrument_token) AS tok
  FROM aliases a JOIN nse ON nse.tradingsymbol = a.alias GROUP BY a.name
), utok AS (
  SELECT n.name AS underlying, CASE WHEN d.c IS NOT NULL THEN CASE WHEN d.c = 1 THEN d.tok END WHEN v2.c = 1 THEN v2.tok END AS token
  FROM names n LEFT JOIN direct d USING (name) LEFT JOIN via v2 USING (name)
), daily AS (
  SELECT instrument_token, CAST(bar_ts AS DATE) AS bar_date, max_by(close, fetch_id) AS close
  FROM bars WHERE interval = 'day' GROUP BY instrument_token, CAST(bar_ts AS DATE)
)
SELECT rng.underlying, d.bar_date AS date, d.close
FROM rng JOIN utok USING (underlying) JOIN daily d ON d.instrument_token = utok.token AND d.bar_date BETWEEN rng.lo - 1 AND rng.hi
