-- Per day: token accounts whose snapshot differs from the previous day's plus transfers.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH s AS (SELECT DISTINCT day, token_account, balance_raw FROM balance_snapshots),
t AS (SELECT DISTINCT tx_id, outer_instruction_index, inner_instruction_index, block_date, from_token_account, to_token_account, amount_raw FROM token_transfers),
net AS (
  SELECT day, token_account, SUM(d) AS net FROM (
    SELECT block_date AS day, to_token_account AS token_account, amount_raw AS d FROM t WHERE to_token_account IS NOT NULL
    UNION ALL SELECT block_date, from_token_account, -amount_raw FROM t WHERE from_token_account IS NOT NULL) GROUP BY ALL
),
chk AS (
  SELECT cur.day, abs(prev.balance_raw + COALESCE(n.net, 0) - cur.balance_raw) AS diff
  FROM s cur JOIN s prev ON prev.token_account = cur.token_account AND prev.day = cur.day - 1
  LEFT JOIN net n ON n.day = cur.day AND n.token_account = cur.token_account
),
days AS (SELECT DISTINCT day FROM s)
SELECT d.day, COUNT(c.diff) AS accounts_checked, COUNT(*) FILTER (WHERE c.diff <> 0) AS accounts_mismatched,
       CAST(COALESCE(SUM(c.diff) FILTER (WHERE c.diff <> 0), 0) AS DECIMAL(38,0)) AS abs_diff_raw
FROM days d LEFT JOIN chk c ON c.day = d.day
WHERE d.day - 1 IN (SELECT day FROM days) GROUP BY d.day
