-- Each trade once (smallest export file and row), numbered by export file and row.
WITH d AS (
  SELECT * FROM fills
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY export_file, row_no) = 1
)
SELECT trade_id, account_id, symbol, trade_date, segment, trade_type,
       CAST(trunc(quantity) AS INTEGER) AS quantity, price, order_execution_time AS executed_at, expiry,
       row_number() OVER (ORDER BY export_file, row_no, trade_id) AS seq
FROM d
