-- The rows a bar write stores: merged bars, one per timestamp.
SELECT instrument_token, interval, bar_ts, close
FROM bars
QUALIFY row_number() OVER (PARTITION BY instrument_token, interval, bar_ts
                           ORDER BY CASE WHEN interval = 'day' THEN -fetch_id ELSE fetch_id END) = 1
