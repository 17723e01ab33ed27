-- Partner balance after every transfer: opening of 2025-12-28 plus all deltas.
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
  LEFT JOIN snap s ON s.address = w.lookup_address AND s.day = DATE '2025-12-28'
  GROUP BY p.partner
),
flows AS (
  SELECT w.partner AS partner, t.tx_id, t.outer_instruction_index, t.inner_instruction_index, t.block_time,
         SUM(CASE WHEN t.to_owner = w.lookup_address THEN t.amount ELSE 0 END
             - CASE WHEN t.from_owner = w.lookup_address THEN t.amount ELSE 0 END) AS delta
  FROM xfer t JOIN wallets w ON t.from_owner = w.lookup_address OR t.to_owner = w.lookup_address
  WHERE t.block_time >= TIMESTAMP '2000-01-01 00:00:00' AND t.block_time < TIMESTAMP '2100-01-01 00:00:00'
  GROUP BY ALL
),
g AS (SELECT partner, SUM(delta) AS d, COUNT(*) AS n, max(block_time) AS last_block_time FROM flows GROUP BY partner)
SELECT o.partner, o.opening + COALESCE(g.d, 0) AS balance, COALESCE(g.n, 0) AS transfers, g.last_block_time
FROM opening o LEFT JOIN g ON g.partner = o.partner
