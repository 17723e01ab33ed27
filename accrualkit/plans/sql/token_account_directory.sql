-- Token accounts with latest owner, first and last day, activity.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH t AS (SELECT DISTINCT tx_id, outer_instruction_index, inner_instruction_index, timezone('UTC', block_time) AS block_time, token_mint_address, token_symbol,
                  from_owner, from_token_account, to_owner, to_token_account FROM token_transfers),
s AS (
  SELECT from_token_account AS acct, from_owner AS owner, block_time AS ts, token_mint_address AS mint, token_symbol AS sym,
         (tx_id, outer_instruction_index, inner_instruction_index) AS k, NULL::DATE AS sday FROM t WHERE from_token_account IS NOT NULL
  UNION ALL
  SELECT to_token_account, to_owner, block_time, token_mint_address, token_symbol, (tx_id, outer_instruction_index, inner_instruction_index), NULL::DATE
  FROM t WHERE to_token_account IS NOT NULL
  UNION ALL
  SELECT token_account, address, CAST(day AS TIMESTAMP) + INTERVAL 86399 SECOND, token_mint_address, token_symbol, NULL, day FROM balance_snapshots
  WHERE token_account IS NOT NULL
),
latest AS (SELECT acct, max(ts) AS mt FROM s GROUP BY acct)
SELECT s.acct AS token_account,
       min(s.owner) FILTER (WHERE s.ts = l.mt) AS owner,
       min(s.mint) FILTER (WHERE s.ts = l.mt) AS token_mint_address,
       min(s.sym) FILTER (WHERE s.ts = l.mt) AS token_symbol,
       CAST(min(s.ts) AS DATE) AS first_seen, CAST(max(s.ts) AS DATE) AS last_seen,
       COUNT(DISTINCT s.k) AS transfers, COUNT(DISTINCT s.sday) AS snapshot_days
FROM s JOIN latest l ON l.acct = s.acct GROUP BY s.acct
