-- Ticks left-joined to the de-duplicated master.
WITH m AS (SELECT * FROM instruments QUALIFY row_number() OVER (PARTITION BY instrument_token) = 1)
SELECT t.batch_file, t.instrument_token, t.last_price AS last_price_ticks, m.last_price AS last_price_instruments,
       m.tradingsymbol, m.instrument_type
FROM ticks t LEFT JOIN m USING (instrument_token)
