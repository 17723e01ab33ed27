WITH moves AS (
  SELECT DISTINCT block_slot, tx_index, tx_id, outer_instruction_index, inner_instruction_index, block_time, from_owner, to_owner,
    CAST(amount_raw AS HUGEINT) AS amount
  FROM token_transfers WHERE token_symbol = 'USDS' AND amount_raw > 0 AND from_owner IS DISTINCT FROM to_owner
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY block_slot, tx_index, tx_id, outer_instruction_index, inner_instruction_index NULLS FIRST) AS place
  FROM moves
),
opening AS (
  SELECT address, greatest(0, sum(CAST(balance_raw AS HUGEINT))) AS opened
  FROM (SELECT DISTINCT address, token_account, balance_raw FROM balance_snapshots WHERE day = DATE '2025-12-28' AND token_symbol = 'USDS')
  GROUP BY address
),
got AS (
  SELECT r.to_owner AS wallet, p.partner, place, amount,
    coalesce(o.opened, 0) + sum(amount) OVER (PARTITION BY r.to_owner ORDER BY place) AS upto
  FROM ranked r LEFT JOIN partner_wallets p ON r.from_owner = p.lookup_address LEFT JOIN opening o ON r.to_owner = o.address
  WHERE r.to_owner IS NOT NULL AND r.to_owner NOT IN (SELECT lookup_address FROM partner_wallets)
),
sent AS (
  SELECT r.from_owner AS wallet, p.partner, place, amount, CAST(date_trunc('week', timezone('UTC', block_time)) AS DATE) AS week_start,
    sum(amount) OVER (PARTITION BY r.from_owner ORDER BY place) AS upto
  FROM ranked r LEFT JOIN partner_wallets p ON r.to_owner = p.lookup_address
  WHERE r.from_owner IS NOT NULL AND r.from_owner NOT IN (SELECT lookup_address FROM partner_wallets)
),
moved AS (
  SELECT s.week_start, g.partner AS from_partner, s.partner AS to_partner,
    sum(least(g.upto, s.upto) - greatest(g.upto - g.amount, s.upto - s.amount)) AS amount
  FROM sent s JOIN got g ON g.wallet = s.wallet AND g.place < s.place AND g.upto > s.upto - s.amount AND g.upto - g.amount < s.upto
  WHERE s.partner IS NOT NULL AND g.partner IS NOT NULL
  GROUP BY ALL
),
total AS (SELECT week_start, partner AS to_partner, sum(amount) AS amount FROM sent WHERE partner IS NOT NULL GROUP BY ALL),
rest AS (
  SELECT t.week_start, CAST(NULL AS VARCHAR) AS from_partner, t.to_partner, t.amount - coalesce(sum(m.amount), 0) AS amount
  FROM total t LEFT JOIN moved m USING (week_start, to_partner) GROUP BY t.week_start, t.to_partner, t.amount
)
SELECT week_start, from_partner, to_partner, CAST(amount AS DECIMAL(38,0)) AS amount_raw
FROM (SELECT * FROM moved UNION ALL SELECT * FROM rest) WHERE amount > 0
