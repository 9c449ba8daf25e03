-- Well-formed pair log lines.
WITH l AS (
  SELECT line_id, account_id, logged_at, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM order_pairs
), p AS (
  SELECT *, string_split(t, ',') AS parts FROM l
)
SELECT line_id, account_id, logged_at,
       regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS buy_order_id,
       regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS sell_order_id
FROM p
WHERE t <> '' AND len(parts) = 2
  AND regexp_replace(parts[1], '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(parts[2], '^\s+|\s+$', '', 'g') <> ''
