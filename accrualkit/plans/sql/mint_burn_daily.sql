-- Daily USDS mints and burns.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH xfer AS (
  SELECT DISTINCT tx_id, outer_instruction_index, inner_instruction_index, timezone('UTC', block_time) AS block_time, block_date, from_owner, to_owner, amount
  FROM token_transfers WHERE token_symbol = 'USDS'
)
SELECT block_date, COUNT(*) FILTER (WHERE from_owner IS NULL) AS mints,
       COALESCE(SUM(amount) FILTER (WHERE from_owner IS NULL), 0) AS minted,
       COUNT(*) FILTER (WHERE to_owner IS NULL) AS burns,
       COALESCE(SUM(amount) FILTER (WHERE to_owner IS NULL), 0) AS burned
FROM xfer GROUP BY block_date
