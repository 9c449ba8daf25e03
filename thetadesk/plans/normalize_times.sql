-- Bars as dates (daily) or start times (intraday).
SELECT instrument_token, interval, fetch_id,
       CASE WHEN interval = 'day' THEN CAST(bar_ts AS DATE) END AS bar_date,
       CASE WHEN interval <> 'day' THEN bar_ts END AS bar_time
FROM bars
