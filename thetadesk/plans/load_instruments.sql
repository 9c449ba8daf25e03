-- The contract master, one row per token.
SELECT instrument_token, tradingsymbol, name, exchange, segment, instrument_type,
       CASE WHEN instrument_type IN ('FUT', 'CE', 'PE') THEN expiry END AS expiry,
       CASE WHEN instrument_type IN ('CE', 'PE') THEN strike END AS strike, lot_size
FROM instruments
QUALIFY row_number() OVER (PARTITION BY instrument_token) = 1
