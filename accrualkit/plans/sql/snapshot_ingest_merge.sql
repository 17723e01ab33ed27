-- Snapshot rows with all key fields, one per day and token account.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
SELECT DISTINCT day, address, token_account, token_mint_address, token_symbol, balance_raw, balance FROM balance_snapshots
WHERE day IS NOT NULL AND address IS NOT NULL AND token_account IS NOT NULL AND balance IS NOT NULL
