-- Per account of the pair log: traded on the date of the latest quote poll when that day is a
-- weekend, or both ids of the latest well-formed line logged by then start with its yyMMdd.
WITH p AS (SELECT max(fetched_at) AS as_of, CAST(max(fetched_at) AS DATE) AS d FROM quote_snaps),
l AS (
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
)
SELECT a.account_id,
       dayofweek(p.d) IN (0, 6) OR coalesce(starts_with(latest.buy_id, strftime(p.d, '%y%m%d')) AND starts_with(latest.sell_id, strftime(p.d, '%y%m%d')), false) AS traded
FROM (SELECT DISTINCT account_id FROM order_pairs) a CROSS JOIN p LEFT JOIN latest USING (account_id)
