-- Replayed end-of-day partner balances against snapshots.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH wallets AS (SELECT DISTINCT partner, lookup_address FROM partner_wallets),
partners AS (SELECT DISTINCT partner FROM partner_wallets),
snap AS (
  SELECT DISTINCT day, address, token_account, balance FROM balance_snapshots WHERE token_symbol = 'USDS'
),
xfer AS (
  SELECT DISTINCT tx_id, outer_instruction_index, inner_instruction_index, timezone('UTC', block_time) AS block_time, block_date, from_owner, to_owner, amount
  FROM token_transfers WHERE token_symbol = 'USDS'
),
opening AS (
  SELECT p.partner, COALESCE(SUM(s.balance), 0) AS opening
  FROM partners p LEFT JOIN wallets w ON w.partner = p.partner
  LEFT JOIN snap s ON s.address = w.lookup_address AND s.day = DATE '2026-01-18'
  GROUP BY p.partner
),
flows AS (
  SELECT w.partner AS partner, t.tx_id, t.outer_instruction_index, t.inner_instruction_index, t.block_time,
         SUM(CASE WHEN t.to_owner = w.lookup_address THEN t.amount ELSE 0 END
             - CASE WHEN t.from_owner = w.lookup_address THEN t.amount ELSE 0 END) AS delta
  FROM xfer t JOIN wallets w ON t.from_owner = w.lookup_address OR t.to_owner = w.lookup_address
  WHERE t.block_time >= TIMESTAMP '2026-01-19 00:00:00' AND t.block_time < TIMESTAMP '2026-04-13 00:00:00'
  GROUP BY ALL
),
days AS (SELECT DATE '2026-01-19' + CAST(i AS INTEGER) AS day FROM range(84) AS t(i)),
rep AS (
  SELECT p.partner, d.day, o.opening + COALESCE(SUM(f.delta), 0) AS replayed
  FROM partners p CROSS JOIN days d JOIN opening o ON o.partner = p.partner
  LEFT JOIN flows f ON f.partner = p.partner AND f.block_time < CAST(d.day + 1 AS TIMESTAMP)
  GROUP BY p.partner, d.day, o.opening
),
present AS (SELECT DISTINCT day FROM snap),
ps AS (SELECT w.partner, s.day, SUM(s.balance) AS bal FROM snap s JOIN wallets w ON w.lookup_address = s.address GROUP BY ALL)
SELECT r.partner, r.day, r.replayed,
       CASE WHEN pr.day IS NULL THEN NULL ELSE COALESCE(ps.bal, 0) END AS snapshot,
       r.replayed - CASE WHEN pr.day IS NULL THEN NULL ELSE COALESCE(ps.bal, 0) END AS diff
FROM rep r LEFT JOIN present pr ON pr.day = r.day LEFT JOIN ps ON ps.partner = r.partner AND ps.day = r.day
