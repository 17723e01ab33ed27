-- Supply per hour of the live window, falling back to the newest day.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH hours AS (
  SELECT TIMESTAMP '2026-03-30 00:00:00' + to_hours(i) AS hr FROM range(325) AS t(i)
),
snap AS (
  SELECT DISTINCT day, address, token_account, balance FROM balance_snapshots WHERE token_symbol = 'USDS'
),
owners AS (SELECT day, address, SUM(balance) AS balance, COUNT(*) AS accounts FROM snap GROUP BY day, address),
daily AS (
  SELECT day, SUM(balance) AS total_supply, COUNT(*) FILTER (WHERE balance > 0) AS holders FROM owners WHERE day >= DATE '2026-03-29' AND day <= DATE '2026-04-12' GROUP BY day
),
latest AS (SELECT total_supply FROM daily ORDER BY day DESC LIMIT 1)
SELECT h.hr, COALESCE(d.total_supply, l.total_supply) AS total_supply, d.total_supply IS NULL AS filled
FROM hours h LEFT JOIN daily d ON d.day = CAST(h.hr AS DATE) CROSS JOIN latest l
