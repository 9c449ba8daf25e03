-- Current state of every order across both dialects.
SELECT account_id, order_id, tradingsymbol,
       CASE upper(trim(transaction_type)) WHEN 'B' THEN 'BUY' WHEN 'S' THEN 'SELL' ELSE upper(trim(transaction_type)) END AS side,
       quantity, upper(trim(status)) AS status, average_price, order_timestamp AS ts,
       upper(trim(status)) = 'COMPLETE' AS is_fill
FROM order_events
QUALIFY row_number() OVER (PARTITION BY account_id, order_id ORDER BY order_timestamp DESC, event_id DESC) = 1
