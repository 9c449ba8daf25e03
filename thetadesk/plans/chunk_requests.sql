-- Disjoint chunks of valid requests: [s, min(s + N, to)], the next a day later.
WITH r AS (
  SELECT request_id, from_date, to_date,
         CASE interval WHEN 'day' THEN 1500 WHEN '5minute' THEN 70 WHEN 'minute' THEN 55 WHEN '60minute' THEN 55 END AS n
  FROM bar_requests WHERE from_date <= to_date
), c AS (
  SELECT request_id, from_date, to_date, n, unnest(range(0, CAST(floor(date_diff('day', from_date, to_date) / (n + 1)) AS BIGINT) + 1)) AS i
  FROM r WHERE n IS NOT NULL
)
SELECT request_id, CAST(i + 1 AS INTEGER) AS chunk_no,
       CAST(from_date + CAST(i * (n + 1) AS INTEGER) AS DATE) AS chunk_from,
       least(CAST(from_date + CAST(i * (n + 1) + n AS INTEGER) AS DATE), to_date) AS chunk_to
FROM c
