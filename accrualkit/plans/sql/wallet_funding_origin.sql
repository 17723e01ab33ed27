WITH RECURSIVE fundings AS (
  SELECT to_owner AS address, from_owner AS first_funder, block_time AS first_funded_at FROM token_transfers
  WHERE token_symbol = 'USDS' AND amount_raw > 0 AND from_owner <> to_owner
  QUALIFY row_number() OVER (PARTITION BY to_owner ORDER BY block_time, from_owner) = 1
),
chain AS (
  SELECT address, first_funder AS reached, first_funded_at AS left_at, 1 AS steps FROM fundings
  UNION ALL
  SELECT c.address, f.first_funder, f.first_funded_at, c.steps + 1
  FROM chain c JOIN fundings f ON f.address = c.reached AND f.first_funded_at < c.left_at
)
SELECT f.address, f.first_funder, f.first_funded_at, c.reached AS origin, c.steps, p.partner AS origin_partner
FROM fundings f
JOIN (SELECT address, arg_max(reached, steps) AS reached, max(steps) AS steps FROM chain GROUP BY address) c USING (address)
LEFT JOIN partner_wallets p ON p.lookup_address = c.reached
