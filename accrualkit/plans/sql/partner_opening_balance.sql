-- Partner holdings from the snapshot of 2026-01-18.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH wallets AS (SELECT DISTINCT partner, lookup_address FROM partner_wallets),
partners AS (SELECT DISTINCT partner FROM partner_wallets),
snap AS (
  SELECT DISTINCT day, address, token_account, balance FROM balance_snapshots WHERE token_symbol = 'USDS'
),
opening AS (
  SELECT p.partner, COALESCE(SUM(s.balance), 0) AS opening
  FROM partners p LEFT JOIN wallets w ON w.partner = p.partner
  LEFT JOIN snap s ON s.address = w.lookup_address AND s.day = DATE '2026-01-18'
  GROUP BY p.partner
)
SELECT partner, opening FROM opening
