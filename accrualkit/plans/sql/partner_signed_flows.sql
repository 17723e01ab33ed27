-- Distinct USDS transfers touching a partner, as signed changes (OR join).
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH wallets AS (SELECT DISTINCT partner, lookup_address FROM partner_wallets),
partners AS (SELECT DISTINCT partner FROM partner_wallets),
xfer AS (
  SELECT DISTINCT tx_id, outer_instruction_index, inner_instruction_index, timezone('UTC', block_time) AS block_time, block_date, from_owner, to_owner, amount
  FROM token_transfers WHERE token_symbol = 'USDS'
),
flows AS (
  SELECT w.partner AS partner, t.tx_id, t.outer_instruction_index, t.inner_instruction_index, t.block_time,
         SUM(CASE WHEN t.to_owner = w.lookup_address THEN t.amount ELSE 0 END
             - CASE WHEN t.from_owner = w.lookup_address THEN t.amount ELSE 0 END) AS delta
  FROM xfer t JOIN wallets w ON t.from_owner = w.lookup_address OR t.to_owner = w.lookup_address
  WHERE t.block_time >= TIMESTAMP '2026-01-19 00:00:00' AND t.block_time < TIMESTAMP '2026-04-13 00:00:00'
  GROUP BY ALL
)
SELECT partner, tx_id, outer_instruction_index, inner_instruction_index, block_time, delta FROM flows
