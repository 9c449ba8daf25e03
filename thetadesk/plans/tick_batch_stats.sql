-- Rows and distinct tokens per batch file.
SELECT batch_file, min(received_at) AS received_at, count(*) AS rows, count(DISTINCT instrument_token) AS symbols
FROM ticks GROUP BY batch_file
