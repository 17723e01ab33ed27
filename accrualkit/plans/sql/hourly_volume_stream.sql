-- Per token and hour: transfers, volume, mints, burns.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH t AS (SELECT DISTINCT tx_id, outer_instruction_index, inner_instruction_index, timezone('UTC', block_time) AS block_time, token_symbol, from_owner, to_owner, amount FROM token_transfers)
SELECT token_symbol, date_trunc('hour', block_time) AS hour, COUNT(*) AS transfers, SUM(amount) AS volume,
       COUNT(*) FILTER (WHERE from_owner IS NULL) AS mints, COUNT(*) FILTER (WHERE to_owner IS NULL) AS burns
FROM t GROUP BY ALL
