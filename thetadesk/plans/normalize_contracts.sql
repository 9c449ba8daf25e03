-- Every distinct fill symbol decoded by position: underlying, two-digit year, weekly code
-- (month digit or O/N/D plus day) or three-letter month (its last Thursday), strike, CE/PE.
WITH s AS (
  SELECT DISTINCT symbol FROM fills
), p AS (
  SELECT symbol,
         regexp_extract(trim(symbol), '^(.+?)([0-9]{2})([1-9OND][0-9]{2}|[A-Z]{3})([0-9]+)(CE|PE)$', ['u', 'yy', 'code', 'k', 'typ']) AS m,
         regexp_matches(trim(symbol), '^(.+?)([0-9]{2})([1-9OND][0-9]{2}|[A-Z]{3})([0-9]+)(CE|PE)$') AS matched
  FROM s
), y AS (
  SELECT *, 2000 + TRY_CAST(m.yy AS INTEGER) AS yr,
         regexp_matches(m.code, '^[A-Z]{3}$') AS monthly,
         CASE substr(m.code, 1, 1) WHEN 'O' THEN 10 WHEN 'N' THEN 11 WHEN 'D' THEN 12 ELSE TRY_CAST(substr(m.code, 1, 1) AS INTEGER) END AS wm
  FROM p
), d AS (
  SELECT *,
         CAST(try_strptime('01-' || m.code || '-' || CAST(yr AS VARCHAR), '%d-%b-%Y') AS DATE) AS month_start,
         CAST(try_strptime(printf('%04d-%02d-%s', yr, wm, substr(m.code, 2, 2)), '%Y-%m-%d') AS DATE) AS weekly
  FROM y
), e AS (
  SELECT *,
         CASE WHEN monthly THEN last_day(month_start) - CAST((dayofweek(last_day(month_start)) - 4 + 7) % 7 AS INTEGER) ELSE weekly END AS expiry
  FROM d
), k AS (
  SELECT *, matched AND regexp_matches(m.u, '^[A-Z0-9&-]+$') AND expiry IS NOT NULL AND TRY_CAST(m.k AS INTEGER) IS NOT NULL AS ok FROM e
)
SELECT symbol,
       CASE WHEN ok THEN m.u END AS underlying,
       CASE WHEN ok THEN expiry END AS expiry,
       CASE WHEN ok THEN TRY_CAST(m.k AS INTEGER) END AS strike,
       CASE WHEN ok THEN m.typ END AS opt_type,
       coalesce(ok, false) AS ok
FROM k
