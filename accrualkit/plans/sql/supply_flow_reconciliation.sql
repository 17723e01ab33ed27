-- Per day: supply change against mints minus burns.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH s AS (SELECT day, SUM(balance_raw) AS raw FROM (SELECT DISTINCT day, token_account, balance_raw FROM balance_snapshots WHERE token_symbol = 'USDS') GROUP BY day),
xfer AS (
  SELECT DISTINCT tx_id, outer_instruction_index, inner_instruction_index, timezone('UTC', block_time) AS block_time, block_date, from_owner, to_owner, amount
  FROM token_transfers WHERE token_symbol = 'USDS'
),
f AS (SELECT block_date AS day, COALESCE(SUM(amount) FILTER (WHERE from_owner IS NULL), 0) AS minted,
             COALESCE(SUM(amount) FILTER (WHERE to_owner IS NULL), 0) AS burned FROM xfer GROUP BY 1)
SELECT c.day, CAST(c.raw - p.raw AS DOUBLE) / 1e6 AS supply_change, COALESCE(f.minted, 0) AS minted, COALESCE(f.burned, 0) AS burned,
       CAST(c.raw - p.raw AS DOUBLE) / 1e6 - (COALESCE(f.minted, 0) - COALESCE(f.burned, 0)) AS diff
FROM s c JOIN s p ON p.day = c.day - 1 LEFT JOIN f ON f.day = c.day
