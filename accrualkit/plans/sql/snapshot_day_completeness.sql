-- Every day between the first and last snapshot, with account counts.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH b AS (SELECT min(day) AS lo, max(day) AS hi FROM balance_snapshots),
days AS (SELECT CAST(b.lo + CAST(i AS INTEGER) AS DATE) AS day FROM b, range((SELECT hi - lo + 1 FROM b)) AS t(i)),
c AS (SELECT day, COUNT(DISTINCT token_account) AS ta, COUNT(DISTINCT token_account) FILTER (WHERE token_symbol = 'USDS') AS ua
      FROM balance_snapshots GROUP BY day)
SELECT d.day, COALESCE(c.ta, 0) AS token_accounts, COALESCE(c.ua, 0) AS usds_accounts, c.day IS NULL AS missing
FROM days d LEFT JOIN c ON c.day = d.day
