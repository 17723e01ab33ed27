-- Distinct USDS transfers with a tracked wallet on both sides.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH xfer AS (
  SELECT DISTINCT tx_id, outer_instruction_index, inner_instruction_index, timezone('UTC', block_time) AS block_time, block_date, from_owner, to_owner, amount
  FROM token_transfers WHERE token_symbol = 'USDS'
)
SELECT t.tx_id, t.outer_instruction_index, t.inner_instruction_index, a.partner AS from_partner, b.partner AS to_partner, t.block_time, t.amount
FROM xfer t JOIN partner_wallets a ON a.lookup_address = t.from_owner JOIN partner_wallets b ON b.lookup_address = t.to_owner
