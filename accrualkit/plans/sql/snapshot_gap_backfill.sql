WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-12-28', DATE '2026-04-13', INTERVAL 1 DAY) r(d)),
landed AS (SELECT DISTINCT day, address, token_account, token_mint_address, token_symbol, balance_raw FROM balance_snapshots),
gaps AS (
  SELECT d.day, (SELECT max(l.day) FROM landed l WHERE l.day < d.day) AS base
  FROM days d WHERE d.day NOT IN (SELECT day FROM landed)
),
moves AS (
  SELECT DISTINCT tx_id, outer_instruction_index, inner_instruction_index, block_date, block_time, token_mint_address,
    token_symbol, from_owner, from_token_account, to_owner, to_token_account, amount_raw
  FROM token_transfers
),
sides AS (
  SELECT block_date, block_time, token_mint_address, token_symbol, from_owner AS address, from_token_account AS token_account,
    -CAST(amount_raw AS DECIMAL(38,0)) AS change FROM moves
  UNION ALL
  SELECT block_date, block_time, token_mint_address, token_symbol, to_owner, to_token_account, amount_raw FROM moves
),
in_gap AS (
  SELECT g.day, s.*, s.block_time = max(s.block_time) OVER (PARTITION BY g.day, s.token_account) AS latest
  FROM gaps g JOIN sides s ON s.block_date > g.base AND s.block_date <= g.day AND s.token_account IS NOT NULL
),
flows AS (
  SELECT day, token_account, sum(change) AS change, min(address) FILTER (latest) AS address,
    min(token_mint_address) FILTER (latest) AS token_mint_address, min(token_symbol) FILTER (latest) AS token_symbol
  FROM in_gap GROUP BY ALL
),
opened AS (SELECT g.day, l.* EXCLUDE (day) FROM gaps g JOIN landed l ON l.day = g.base)
SELECT day, CASE WHEN o.address IS NULL THEN f.address ELSE o.address END AS address, token_account,
  CASE WHEN o.address IS NULL THEN f.token_mint_address ELSE o.token_mint_address END AS token_mint_address,
  CASE WHEN o.address IS NULL THEN f.token_symbol ELSE o.token_symbol END AS token_symbol,
  coalesce(o.balance_raw, 0) + coalesce(f.change, 0) AS balance_raw,
  CAST(coalesce(o.balance_raw, 0) + coalesce(f.change, 0) AS DOUBLE) / 1e6 AS balance
FROM opened o FULL JOIN flows f USING (day, token_account)
