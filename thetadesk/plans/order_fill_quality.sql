-- Time to fill, limit changes and slippage of completed orders; events delivered again count once.
WITH a AS (SELECT * FROM order_events UNION ALL BY NAME SELECT * FROM resting_orders),
ev AS (
  SELECT account_id, order_id, order_timestamp AS ts, event_id, tradingsymbol, quantity, price, average_price,
         CASE left(upper(trim(transaction_type)), 1) WHEN 'B' THEN 'BUY' ELSE 'SELL' END AS side, upper(trim(status)) AS status
  FROM a
  QUALIFY row_number() OVER (PARTITION BY account_id, source, order_id, tradingsymbol, transaction_type, quantity, status, average_price, price, order_timestamp, exchange_timestamp ORDER BY event_id) = 1
), n AS (
  SELECT *, row_number() OVER w AS i, lag(price) OVER w AS before, count(*) OVER (PARTITION BY account_id, order_id) AS last_i
  FROM ev WINDOW w AS (PARTITION BY account_id, order_id ORDER BY ts, event_id)
), f AS (SELECT account_id, order_id, min(i) AS filled_i FROM n WHERE status = 'COMPLETE' GROUP BY ALL)
SELECT c.account_id, c.order_id, c.tradingsymbol, c.side, c.quantity, p.ts AS placed_at, d.ts AS filled_at,
       (SELECT count(*) FROM n m WHERE m.account_id = c.account_id AND m.order_id = c.order_id AND m.i BETWEEN 2 AND f.filled_i AND m.price <> m.before) AS limit_changes,
       nullif(p.price, 0) AS first_limit, c.average_price AS fill_price,
       c.quantity * (c.average_price - nullif(p.price, 0)) * CASE c.side WHEN 'BUY' THEN 1 ELSE -1 END AS slippage
FROM f
JOIN n c ON c.account_id = f.account_id AND c.order_id = f.order_id AND c.i = c.last_i AND c.status = 'COMPLETE'
JOIN n p ON p.account_id = f.account_id AND p.order_id = f.order_id AND p.i = 1
JOIN n d ON d.account_id = f.account_id AND d.order_id = f.order_id AND d.i = f.filled_i
