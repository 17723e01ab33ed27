-- Distinct USDS transfers of at least 250,000 touching a tracked wallet.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH xfer AS (
  SELECT DISTINCT tx_id, outer_instruction_index, inner_instruction_index, timezone('UTC', block_time) AS block_time, block_date, from_owner, to_owner, amount
  FROM token_transfers WHERE token_symbol = 'USDS'
)
SELECT t.tx_id, t.outer_instruction_index, t.inner_instruction_index, t.block_time, t.amount, a.partner AS from_partner, b.partner AS to_partner
FROM xfer t LEFT JOIN partner_wallets a ON a.lookup_address = t.from_owner LEFT JOIN partner_wallets b ON b.lookup_address = t.to_owner
WHERE t.amount >= 250000 AND (a.partner IS NOT NULL OR b.partner IS NOT NULL)
