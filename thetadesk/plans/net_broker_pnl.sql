-- Broker P&L per snapshot.
SELECT snapshot_id, account_id, fetched_at, CAST(len(net) AS INTEGER) AS positions,
       coalesce(list_sum(list_transform(net, lambda x: coalesce(x.pnl, 0.0))), 0.0) AS pnl
FROM account_snapshots
