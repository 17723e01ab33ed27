-- End-of-day balance per owner wallet.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH snap AS (
  SELECT DISTINCT day, address, token_account, balance FROM balance_snapshots WHERE token_symbol = 'USDS'
)
SELECT day, address, SUM(balance) AS balance, COUNT(*) AS accounts FROM snap GROUP BY day, address
