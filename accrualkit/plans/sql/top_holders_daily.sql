-- Twenty largest owners per snapshot day with their share.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH snap AS (
  SELECT DISTINCT day, address, token_account, balance FROM balance_snapshots WHERE token_symbol = 'USDS'
),
owners AS (SELECT day, address, SUM(balance) AS balance, COUNT(*) AS accounts FROM snap GROUP BY day, address),
daily AS (
  SELECT day, SUM(balance) AS total_supply, COUNT(*) FILTER (WHERE balance > 0) AS holders FROM owners  GROUP BY day
),
ranked AS (SELECT day, address, balance, row_number() OVER (PARTITION BY day ORDER BY balance DESC, address) AS rank FROM owners)
SELECT r.day, CAST(r.rank AS INTEGER) AS rank, r.address, r.balance,
       CASE WHEN d.total_supply = 0 THEN NULL ELSE r.balance / d.total_supply END AS share
FROM ranked r JOIN daily d ON d.day = r.day WHERE r.rank <= 20
