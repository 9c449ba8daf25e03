-- Calls and puts of every underlying with 10 to 30 calendar days to expiry at the date of
-- the latest quote poll, one row per token.
WITH p AS (SELECT CAST(max(fetched_at) AS DATE) AS d FROM quote_snaps)
SELECT DISTINCT instrument_token, tradingsymbol, expiry, strike, instrument_type, lot_size,
       CAST(expiry - p.d AS INTEGER) AS days
FROM instruments, p
WHERE instrument_type IN ('CE', 'PE') AND expiry - p.d BETWEEN 10 AND 30
