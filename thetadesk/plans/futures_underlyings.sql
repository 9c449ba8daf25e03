-- Names of NFO rows whose symbol ends in FUT.
SELECT DISTINCT name AS underlying FROM instruments WHERE exchange = 'NFO' AND tradingsymbol LIKE '%FUT'
