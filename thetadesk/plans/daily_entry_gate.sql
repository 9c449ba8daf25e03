-- Per account in any of the snapshot, ledger and pair tables, on the date of the latest quote
-- poll: margin at or above 130,000, not yet traded that day, and a positive entry probability.
WITH p AS (SELECT max(fetched_at) AS as_of FROM quote_snaps),
r AS (
  SELECT account_id, row_no, cells,
         list_position(list_transform(cells, lambda x: coalesce(trim(x), '') = ''), true) AS blank
  FROM ledger_rows WHERE sheet = 'spreads' AND row_no >= 3
), cut AS (
  SELECT account_id, CASE WHEN blank > 0 THEN cells[1:blank - 1] ELSE cells END AS c FROM r
), s AS (
  SELECT account_id, split_part(trim(c[1]), ' - ', 1) AS long_label, TRY_CAST(trim(c[5]) AS DOUBLE) AS max_loss
  FROM cut WHERE len(c) >= 4
), e AS (
  SELECT account_id, max_loss,
         CAST(try_strptime(regexp_extract(long_label, '^(.+) ([0-9]{2}) ([A-Za-z]{3}) ([0-9]{4}) ([0-9]+)(CE|PE)$', 2) || '-' ||
                           regexp_extract(long_label, '^(.+) ([0-9]{2}) ([A-Za-z]{3}) ([0-9]{4}) ([0-9]+)(CE|PE)$', 3) || '-' ||
                           regexp_extract(long_label, '^(.+) ([0-9]{2}) ([A-Za-z]{3}) ([0-9]{4}) ([0-9]+)(CE|PE)$', 4), '%d-%b-%Y') AS DATE) AS expiry
  FROM s
), d AS (
  SELECT account_id, max_loss,
         CAST(floor(epoch_us(CAST(expiry AS TIMESTAMP) - p.as_of) / 86400000000.0) AS INTEGER) AS days
  FROM e, p
), risk AS (
  SELECT account_id,
       coalesce(CAST(trunc(sum(CASE WHEN days > 0 THEN CAST(max_loss AS DECIMAL(20,4)) END)) AS BIGINT), 0) AS total_max_loss,
       coalesce(CAST(trunc(avg(CASE WHEN days > 0 THEN CAST(max_loss AS DECIMAL(20,4)) END)) AS BIGINT), 0) AS avg_max_loss,
       coalesce(min(CASE WHEN days > 0 THEN days END), 0) AS min_days
FROM (SELECT DISTINCT account_id FROM ledger_rows WHERE sheet = 'spreads') sa LEFT JOIN d USING (account_id)
  GROUP BY account_id
), accts AS (
  SELECT account_id FROM account_snapshots UNION SELECT account_id FROM ledger_rows UNION SELECT account_id FROM order_pairs
), risk0 AS (
  SELECT a.account_id, coalesce(risk.total_max_loss, 0) AS total_max_loss, coalesce(risk.avg_max_loss, 0) AS avg_max_loss,
         coalesce(risk.min_days, 0) AS min_days
  FROM accts a LEFT JOIN risk USING (account_id)
), adj AS (
  SELECT account_id, total_max_loss AS l,
         CASE WHEN avg_max_loss = 0 THEN 75000 ELSE avg_max_loss END AS a,
         CASE WHEN min_days > 5 THEN min_days - 2 * CAST(trunc(min_days / 7) AS INTEGER) ELSE min_days END AS d0
  FROM risk0
), rm AS (
  SELECT account_id, l, a, CASE WHEN d0 = 0 THEN 1 ELSE d0 END AS d,
         CAST(trunc(1000000.0 / a) AS BIGINT) - CAST(trunc(l / a) AS BIGINT) AS room
  FROM adj
), admit AS (
  SELECT account_id, CASE WHEN l > 1000000 THEN 0.0 ELSE greatest(least(1.0, room / (4.0 * d)), 0.0) END AS risk_p FROM rm
), snap AS (
  SELECT account_id, equity.available.live_balance AS live_balance
  FROM account_snapshots, p WHERE fetched_at <= p.as_of
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
), l AS (
  SELECT line_id, account_id, logged_at, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM order_pairs
), parts AS (
  SELECT *, string_split(t, ',') AS xs FROM l
), ok AS (
  SELECT line_id, account_id, logged_at,
         regexp_replace(xs[1], '^\s+|\s+$', '', 'g') AS buy_id, regexp_replace(xs[2], '^\s+|\s+$', '', 'g') AS sell_id
  FROM parts
  WHERE t <> '' AND len(xs) = 2 AND regexp_replace(xs[1], '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(xs[2], '^\s+|\s+$', '', 'g') <> ''
), latest AS (
  SELECT ok.* FROM ok, p WHERE logged_at <= p.as_of
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY logged_at DESC, line_id DESC) = 1
), g AS (
  SELECT a.account_id,
         coalesce(snap.live_balance >= 130000, false) AS margin_ok,
         dayofweek(CAST(p.as_of AS DATE)) IN (0, 6)
           OR coalesce(starts_with(latest.buy_id, strftime(CAST(p.as_of AS DATE), '%y%m%d'))
                       AND starts_with(latest.sell_id, strftime(CAST(p.as_of AS DATE), '%y%m%d')), false) AS traded,
         admit.risk_p
  FROM accts a CROSS JOIN p LEFT JOIN snap USING (account_id) LEFT JOIN latest USING (account_id) LEFT JOIN admit USING (account_id)
)
SELECT account_id, margin_ok, traded, risk_p, margin_ok AND NOT traded AND coalesce(risk_p > 0, false) AS allowed FROM g
