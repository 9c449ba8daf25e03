-- Update time of every exported sheet, from the ninth cell of its first row, and its age at export.
WITH stamps AS (
  SELECT account_id, sheet, exported_at,
         CASE WHEN row_no = 1 THEN TRY_CAST(regexp_extract(cells[9], '(?i)updated at:\s*([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})', 1) AS TIMESTAMP) END AS stamp
  FROM ledger_rows
), sheets AS (
  SELECT account_id, sheet, max(stamp) AS updated_at, max(exported_at) AS exported_at FROM stamps GROUP BY account_id, sheet
)
SELECT *, CAST(floor((epoch_us(exported_at) - epoch_us(updated_at)) / 1000000.0) AS BIGINT) AS age_seconds FROM sheets
