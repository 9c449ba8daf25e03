-- Requests not served before under the same key, or forced.
SELECT request_id, instrument_token, interval, from_date, to_date, oi
FROM bar_requests
QUALIFY force OR row_number() OVER (PARTITION BY instrument_token, interval, from_date, to_date ORDER BY requested_at, request_id) = 1
