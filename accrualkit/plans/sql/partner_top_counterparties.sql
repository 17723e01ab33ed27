-- Ten wallets each partner moves the most USDS with.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH wallets AS (SELECT DISTINCT partner, lookup_address FROM partner_wallets),
partners AS (SELECT DISTINCT partner FROM partner_wallets),
xfer AS (
  SELECT DISTINCT tx_id, outer_instruction_index, inner_instruction_index, timezone('UTC', block_time) AS block_time, block_date, from_owner, to_owner, amount
  FROM token_transfers WHERE token_symbol = 'USDS'
),
legs AS (
  SELECT w.partner, t.tx_id, t.outer_instruction_index, t.inner_instruction_index, t.amount,
         CASE WHEN t.to_owner = w.lookup_address THEN t.from_owner ELSE t.to_owner END AS cp
  FROM xfer t JOIN wallets w ON t.from_owner = w.lookup_address OR t.to_owner = w.lookup_address
),
cps AS (SELECT DISTINCT partner, tx_id, outer_instruction_index, inner_instruction_index, amount, cp FROM legs
        WHERE cp IS NOT NULL AND cp NOT IN (SELECT lookup_address FROM wallets w2 WHERE w2.partner = legs.partner)),
v AS (SELECT partner, cp AS counterparty, SUM(amount) AS volume, COUNT(*) AS transfers FROM cps GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY partner ORDER BY volume DESC, counterparty) AS rank FROM v)
SELECT partner, CAST(rank AS INTEGER) AS rank, counterparty, volume, transfers FROM r WHERE rank <= 10
