-- Valid transfers, one row per transfer key.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH v AS (
  SELECT * FROM token_transfers
  WHERE block_date = CAST(timezone('UTC', block_time) AS DATE)
    AND block_month = date_trunc('month', CAST(timezone('UTC', block_time) AS DATE))
    AND amount_raw >= 0
    AND abs(amount - CAST(amount_raw AS DOUBLE) / 1e6) <= 1e-9 * abs(CAST(amount_raw AS DOUBLE) / 1e6)
    AND (from_owner IS NULL) = (from_token_account IS NULL)
    AND (to_owner IS NULL) = (to_token_account IS NULL)
    AND (from_owner IS NOT NULL OR to_owner IS NOT NULL)
)
SELECT DISTINCT tx_id, outer_instruction_index, inner_instruction_index, block_slot, timezone('UTC', block_time) AS block_time, block_date,
       block_month, tx_index, token_mint_address, token_symbol, from_owner, from_token_account, to_owner, to_token_account, amount_raw, amount
FROM v
