WITH opening AS (
  SELECT address, CAST(sum(balance_raw) AS DECIMAL(38,0)) AS opened
  FROM (SELECT DISTINCT address, token_account, balance_raw FROM balance_snapshots WHERE day = DATE '2025-12-28' AND token_symbol = 'USDS')
  GROUP BY address
),
moves AS (
  SELECT DISTINCT tx_id, outer_instruction_index, inner_instruction_index, block_time, from_owner, to_owner, amount_raw
  FROM token_transfers WHERE token_symbol = 'USDS'
),
legs AS (
  SELECT to_owner AS address, block_time, CAST(amount_raw AS DECIMAL(38,0)) AS change FROM moves WHERE to_owner IS NOT NULL
  UNION ALL
  SELECT from_owner, block_time, -CAST(amount_raw AS DECIMAL(38,0)) FROM moves WHERE from_owner IS NOT NULL
),
moments AS (
  SELECT address, TIMESTAMPTZ '2025-12-29 00:00:00+00' AS moment FROM opening
  UNION SELECT address, TIMESTAMPTZ '2025-12-29 00:00:00+00' FROM legs
  UNION SELECT address, block_time FROM legs
),
changes AS (SELECT address, block_time AS moment, sum(change) AS change FROM legs GROUP BY ALL),
balances AS (
  SELECT m.address, m.moment, coalesce(o.opened, 0) + sum(coalesce(c.change, 0)) OVER (PARTITION BY m.address ORDER BY m.moment) AS balance_raw
  FROM moments m LEFT JOIN changes c USING (address, moment) LEFT JOIN opening o USING (address)
),
starts AS (
  SELECT *, lag(balance_raw) OVER (PARTITION BY address ORDER BY moment) AS previous FROM balances
  QUALIFY previous IS NULL OR previous <> balance_raw
)
SELECT address, moment AS valid_from, lead(moment) OVER (PARTITION BY address ORDER BY moment) AS valid_to, balance_raw FROM starts
