-- Latest snapshot per account at the latest quote time, against the 130,000 floor.
WITH p AS (SELECT max(fetched_at) AS as_of FROM quote_snaps),
s AS (
  SELECT account_id, equity.available.live_balance AS live_balance
  FROM account_snapshots, p WHERE fetched_at <= p.as_of
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
)
SELECT account_id, live_balance, coalesce(live_balance >= 130000, false) AS passed FROM s
