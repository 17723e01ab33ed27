-- Snapshot balance and share of supply per partner and residual per day.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH snap AS (
  SELECT DISTINCT day, address, token_account, balance FROM balance_snapshots WHERE token_symbol = 'USDS'
),
owners AS (SELECT day, address, SUM(balance) AS balance FROM snap GROUP BY day, address),
per AS (
  SELECT o.day, COALESCE(w.partner, 'residual') AS partner, SUM(o.balance) AS balance
  FROM owners o LEFT JOIN partner_wallets w ON w.lookup_address = o.address GROUP BY ALL
)
SELECT day, partner, balance,
       CASE WHEN SUM(balance) OVER (PARTITION BY day) = 0 THEN NULL ELSE balance / SUM(balance) OVER (PARTITION BY day) END AS share
FROM per
