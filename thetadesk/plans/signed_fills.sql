-- Derivative fills with integer quantity, negated for sells; repeats kept.
SELECT trade_id, account_id, symbol, trade_date,
       CAST(trunc(quantity) AS INTEGER) * CASE WHEN trade_type = 'sell' THEN -1 ELSE 1 END AS qty,
       price, order_execution_time AS executed_at, expiry
FROM fills
WHERE segment = 'FO'
