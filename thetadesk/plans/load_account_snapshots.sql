-- One row per net position element.
SELECT snapshot_id, CAST(pos AS INTEGER) AS pos, account_id, fetched_at, equity.available.live_balance AS live_balance,
       e.tradingsymbol, e.exchange, e.quantity, e.average_price, e.last_price, e.pnl
FROM (SELECT *, unnest(net) AS e, unnest(generate_series(1, len(net))) AS pos FROM account_snapshots)
