-- Per day and token: transfers, volume, distinct senders and receivers.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH t AS (SELECT DISTINCT tx_id, outer_instruction_index, inner_instruction_index, block_date, token_symbol, from_owner, to_owner, amount FROM token_transfers)
SELECT block_date, token_symbol, COUNT(*) AS transfers, SUM(amount) AS volume,
       COUNT(DISTINCT from_owner) AS senders, COUNT(DISTINCT to_owner) AS receivers
FROM t GROUP BY block_date, token_symbol
