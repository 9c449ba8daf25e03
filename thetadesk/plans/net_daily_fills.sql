-- Daily net per account and symbol of de-duplicated derivative fills.
WITH d AS (
  SELECT * FROM fills
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY export_file, row_no) = 1
), s AS (
  SELECT *, CAST(trunc(quantity) AS INTEGER) * CASE WHEN trade_type = 'sell' THEN -1 ELSE 1 END AS qty
  FROM d WHERE segment = 'FO'
)
SELECT account_id, trade_date, symbol, CAST(sum(qty) AS INTEGER) AS qty,
       avg(CAST(price AS DECIMAL(18,4))) AS price, max(order_execution_time) AS last_exec,
       first(expiry ORDER BY export_file, row_no) AS expiry,
       CASE WHEN sum(qty) < 0 THEN 'sell' ELSE 'buy' END AS side
FROM s GROUP BY account_id, trade_date, symbol
