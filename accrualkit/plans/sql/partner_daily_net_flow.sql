-- Daily inflow, outflow and net flow per partner.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH wallets AS (SELECT DISTINCT partner, lookup_address FROM partner_wallets),
partners AS (SELECT DISTINCT partner FROM partner_wallets),
xfer AS (
  SELECT DISTINCT tx_id, outer_instruction_index, inner_instruction_index, timezone('UTC', block_time) AS block_time, block_date, from_owner, to_owner, amount
  FROM token_transfers WHERE token_symbol = 'USDS'
),
pt AS (
  SELECT w.partner, t.tx_id, t.outer_instruction_index, t.inner_instruction_index, t.block_date, t.amount,
         COALESCE(bool_or(t.to_owner = w.lookup_address), false) AS inb, COALESCE(bool_or(t.from_owner = w.lookup_address), false) AS outb
  FROM xfer t JOIN wallets w ON t.from_owner = w.lookup_address OR t.to_owner = w.lookup_address
  GROUP BY ALL
)
SELECT partner, block_date, COUNT(*) AS transfers,
       COALESCE(SUM(amount) FILTER (WHERE inb AND NOT outb), 0) AS inflow,
       COALESCE(SUM(amount) FILTER (WHERE outb AND NOT inb), 0) AS outflow,
       COALESCE(SUM(amount) FILTER (WHERE inb AND NOT outb), 0) - COALESCE(SUM(amount) FILTER (WHERE outb AND NOT inb), 0) AS net
FROM pt GROUP BY partner, block_date
