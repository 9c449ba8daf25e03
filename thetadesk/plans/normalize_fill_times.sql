-- Fills with their execution time cut to whole seconds.
SELECT trade_id, account_id, export_file, row_no, date_trunc('second', order_execution_time) AS executed_at FROM fills
