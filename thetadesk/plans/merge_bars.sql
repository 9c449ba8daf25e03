-- One bar per timestamp: daily bars keep the highest fetch, intraday the lowest.
SELECT instrument_token, interval, bar_ts, open, high, low, close, volume, oi
FROM bars
QUALIFY row_number() OVER (PARTITION BY instrument_token, interval, bar_ts
                           ORDER BY CASE WHEN interval = 'day' THEN -fetch_id ELSE fetch_id END) = 1
