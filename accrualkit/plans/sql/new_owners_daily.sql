-- Owners touching USDS for the first time per day, and the running total.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH xfer AS (
  SELECT DISTINCT tx_id, outer_instruction_index, inner_instruction_index, timezone('UTC', block_time) AS block_time, block_date, from_owner, to_owner, amount
  FROM token_transfers WHERE token_symbol = 'USDS'
),
o AS (SELECT from_owner AS owner, block_date FROM xfer WHERE from_owner IS NOT NULL
      UNION ALL SELECT to_owner, block_date FROM xfer WHERE to_owner IS NOT NULL),
firsts AS (SELECT owner, min(block_date) AS d FROM o GROUP BY owner),
days AS (SELECT DISTINCT block_date FROM xfer)
SELECT days.block_date,
       (SELECT COUNT(*) FROM firsts f WHERE f.d = days.block_date) AS new_owners,
       (SELECT COUNT(*) FROM firsts f WHERE f.d <= days.block_date) AS owners_to_date
FROM days
