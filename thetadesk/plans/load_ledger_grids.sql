-- Typed legs of the positions sheets: rows after the header, cut at the first empty cell,
-- kept when four cells remain.
WITH pos_rows AS (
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
)
SELECT account_id, row_no, label, qty, entry_ts, entry_price, current_price, spread_number FROM g
