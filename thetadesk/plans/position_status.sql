-- Each decodable (account, label) of the positions sheets, open while 15:30 on its expiry
-- date is later than the latest quote poll time, else expired.
WITH p AS (SELECT max(fetched_at) AS as_of FROM quote_snaps),
r AS (
  SELECT account_id, row_no, cells,
         list_position(list_transform(cells, lambda x: coalesce(trim(x), '') = ''), true) AS blank
  FROM ledger_rows WHERE sheet = 'positions' AND row_no >= 2
), cut AS (
  SELECT account_id, CASE WHEN blank > 0 THEN cells[1:blank - 1] ELSE cells END AS c FROM r
), legs AS (
  SELECT account_id, trim(c[1]) AS label FROM cut WHERE len(c) >= 4
), dec AS (
  SELECT DISTINCT account_id, label,
         CAST(try_strptime(regexp_extract(label, '^(.+) ([0-9]{2}) ([A-Za-z]{3}) ([0-9]{4}) ([0-9]+)(CE|PE)$', 2) || '-' ||
                           regexp_extract(label, '^(.+) ([0-9]{2}) ([A-Za-z]{3}) ([0-9]{4}) ([0-9]+)(CE|PE)$', 3) || '-' ||
                           regexp_extract(label, '^(.+) ([0-9]{2}) ([A-Za-z]{3}) ([0-9]{4}) ([0-9]+)(CE|PE)$', 4), '%d-%b-%Y') AS DATE) AS expiry
  FROM legs WHERE regexp_matches(label, '^(.+) ([0-9]{2}) ([A-Za-z]{3}) ([0-9]{4}) ([0-9]+)(CE|PE)$')
)
SELECT account_id, label, expiry,
       CASE WHEN CAST(expiry AS TIMESTAMP) + INTERVAL 15 HOUR + INTERVAL 30 MINUTE > p.as_of THEN 'open' ELSE 'expired' END AS status
FROM dec, p WHERE expiry IS NOT NULL
