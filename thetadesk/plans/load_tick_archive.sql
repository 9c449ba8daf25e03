-- Ticks with arrival time from the batch file name.
SELECT batch_file,
       try_strptime(regexp_replace(batch_file, '\.pickle$', ''), '%Y-%m-%d-%H-%M-%S-%f') AS arrival_ts,
       feed_id, instrument_token, mode, last_price, volume_traded, oi, exchange_timestamp
FROM ticks
