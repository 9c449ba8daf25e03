-- Polled quotes, exact repeats once, with first-level bid and ask.
SELECT request_id, fetched_at, quote_key, instrument_token, last_price,
       depth.buy[1].price AS bid, depth.sell[1].price AS ask, buy_quantity, sell_quantity
FROM (SELECT DISTINCT * FROM quote_snaps)
