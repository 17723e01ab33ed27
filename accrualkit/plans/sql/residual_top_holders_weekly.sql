-- Largest untracked owners per week by mean snapshot balance.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH snap AS (
  SELECT DISTINCT day, address, token_account, balance FROM balance_snapshots WHERE token_symbol = 'USDS'
),
owners AS (SELECT day, address, SUM(balance) AS balance, COUNT(*) AS accounts FROM snap GROUP BY day, address),
daily AS (
  SELECT day, SUM(balance) AS total_supply, COUNT(*) FILTER (WHERE balance > 0) AS holders FROM owners WHERE day >= DATE '2026-01-19' AND day <= DATE '2026-04-12' GROUP BY day
),
wdays AS (SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, COUNT(*) AS n FROM daily GROUP BY 1),
untracked AS (SELECT * FROM owners WHERE day BETWEEN DATE '2026-01-19' AND DATE '2026-04-12'
              AND address NOT IN (SELECT lookup_address FROM partner_wallets)),
avgb AS (SELECT CAST(date_trunc('week', u.day) AS DATE) AS week_start, u.address, SUM(u.balance) AS s FROM untracked u GROUP BY ALL),
ranked AS (SELECT a.week_start, a.address, a.s / w.n AS avg_balance,
                  row_number() OVER (PARTITION BY a.week_start ORDER BY a.s / w.n DESC, a.address) AS rank
           FROM avgb a JOIN wdays w ON w.week_start = a.week_start)
SELECT week_start, CAST(rank AS INTEGER) AS rank, address, avg_balance FROM ranked WHERE rank <= 10
