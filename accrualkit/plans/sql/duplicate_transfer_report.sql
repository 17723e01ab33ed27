-- Transfers with more than one row.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
SELECT tx_id, outer_instruction_index, inner_instruction_index, COUNT(*) AS copies,
       COUNT(DISTINCT (block_slot, block_time, block_date, block_month, tx_index, token_mint_address, token_symbol, from_owner,
                       from_token_account, to_owner, to_token_account, amount_raw, amount)) = 1 AS identical,
       timezone('UTC', min(block_time)) AS block_time
FROM token_transfers GROUP BY tx_id, outer_instruction_index, inner_instruction_index HAVING COUNT(*) > 1
