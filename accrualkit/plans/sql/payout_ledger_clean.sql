-- Clean payout ledger: one row per week and payee.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH p AS (
  SELECT week_start, lower(regexp_replace(partner, '^\s+|\s+$', '', 'g')) AS partner, paid_amount, timezone('UTC', paid_at) AS paid_at
  FROM (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY payment_id) AS rn FROM payout_ledger) WHERE rn = 1
)
SELECT week_start, partner, SUM(paid_amount) AS paid, COUNT(*) AS payments, min(paid_at) AS first_paid_at, max(paid_at) AS last_paid_at
FROM p GROUP BY week_start, partner
