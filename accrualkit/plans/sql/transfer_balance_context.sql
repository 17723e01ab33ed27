WITH opening AS (
  SELECT address, sum(balance_raw) AS opened
  FROM (SELECT DISTINCT address, token_account, balance_raw FROM balance_snapshots WHERE day = DATE '2025-12-28' AND token_symbol = 'USDS')
  GROUP BY address
),
moves AS (
  SELECT DISTINCT tx_id, outer_instruction_index, inner_instruction_index, block_time, from_owner, to_owner, amount_raw
  FROM token_transfers WHERE token_symbol = 'USDS'
),
legs AS (
  SELECT to_owner AS address, block_time, CAST(amount_raw AS DECIMAL(38,0)) AS change FROM moves
  UNION ALL SELECT from_owner, block_time, -CAST(amount_raw AS DECIMAL(38,0)) FROM moves
),
seconds AS (SELECT address, block_time, sum(change) AS change FROM legs WHERE address IS NOT NULL GROUP BY ALL),
balances AS (
  SELECT address, block_time, change, coalesce(opened, 0) + sum(change) OVER (PARTITION BY address ORDER BY block_time) AS after
  FROM seconds LEFT JOIN opening USING (address)
)
SELECT tx_id, outer_instruction_index, inner_instruction_index, m.block_time, from_owner, to_owner, amount_raw,
  f.after - f.change AS from_before_raw, t.after - t.change AS to_before_raw,
  CASE WHEN f.after - f.change > 0 THEN CAST(amount_raw AS DOUBLE) / CAST(f.after - f.change AS DOUBLE) END AS share_sent,
  f.after >= 0 AS covered
FROM moves m
LEFT JOIN balances f ON f.address = from_owner AND f.block_time = m.block_time
LEFT JOIN balances t ON t.address = to_owner AND t.block_time = m.block_time
