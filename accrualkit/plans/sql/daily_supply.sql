-- Total USDS supply and positive holders per snapshot day.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH snap AS (
  SELECT DISTINCT day, address, token_account, balance FROM balance_snapshots WHERE token_symbol = 'USDS'
),
owners AS (SELECT day, address, SUM(balance) AS balance, COUNT(*) AS accounts FROM snap GROUP BY day, address),
daily AS (
  SELECT day, SUM(balance) AS total_supply, COUNT(*) FILTER (WHERE balance > 0) AS holders FROM owners  GROUP BY day
)
SELECT day, total_supply, holders FROM daily
