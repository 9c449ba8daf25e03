-- Ticks received between 09:15:00 and 15:45:00 inclusive.
SELECT batch_file, received_at, feed_id, instrument_token, last_price
FROM ticks
WHERE CAST(received_at AS TIME) BETWEEN TIME '09:15:00' AND TIME '15:45:00'
