-- All stored daily bars.
SELECT instrument_token, interval, bar_ts, open, high, low, close, volume, oi, fetch_id
FROM bars WHERE interval = 'day'
