-- Completed order pairs against the lines of the pair log.
WITH ev AS (
  SELECT account_id, order_id, event_id, order_timestamp, left(upper(trim(transaction_type)), 1) AS side, upper(trim(status)) AS status
  FROM order_events
), cur AS (
  SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY account_id, order_id ORDER BY order_timestamp DESC, event_id DESC) = 1
), f AS (
  SELECT *, lag(side) OVER w AS p_side, lag(order_id) OVER w AS p_id FROM cur WHERE status = 'COMPLETE'
  WINDOW w AS (PARTITION BY account_id ORDER BY order_timestamp, order_id)
), done AS (
  SELECT account_id, p_id AS buy_order_id, order_id AS sell_order_id FROM f WHERE side = 'S' AND p_side = 'B'
), l AS (
  SELECT account_id, logged_at, list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS ids FROM order_pairs
), logged AS (
  SELECT account_id, ids[1] AS buy_order_id, ids[2] AS sell_order_id, count(*) AS n, min(logged_at) AS first_at
  FROM l WHERE len(ids) = 2 AND ids[1] <> '' AND ids[2] <> '' GROUP BY ALL
)
SELECT account_id, buy_order_id, sell_order_id, d.account_id IS NOT NULL AS completed, coalesce(n, 0) AS times_logged, first_at AS first_logged_at
FROM (SELECT account_id, buy_order_id, sell_order_id FROM done UNION SELECT account_id, buy_order_id, sell_order_id FROM logged)
LEFT JOIN logged USING (account_id, buy_order_id, sell_order_id)
LEFT JOIN done d USING (account_id, buy_order_id, sell_order_id)
