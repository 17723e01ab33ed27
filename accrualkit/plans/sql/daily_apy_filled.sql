-- APY in force at the end of every day from 2024-09-01, carried forward.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH rc AS (
  SELECT tx_hash, trace_address, timezone('UTC', block_time) AS block_time, block_date, block_number,
         CASE WHEN ('0x' || substr(hex(input), 73, 32))::UHUGEINT = 0
              THEN ('0x' || substr(hex(input), 105, 32))::UHUGEINT::DOUBLE
              ELSE ('0x' || substr(hex(input), 73, 32))::UHUGEINT::DOUBLE * 340282366920938463463374607431768211456.0
                   + ('0x' || substr(hex(input), 105, 32))::UHUGEINT::DOUBLE END AS rate
  FROM contract_calls
  WHERE hex(to_address) = '5E1F0C2A9B7D4E3F8A6C1B0D2E4F6A8C9B7D5E3F' AND success AND octet_length(input) >= 68
    AND substr(hex(input), 1, 8) = '29AE8114'
    AND substr(hex(input), 9, 64) = '7373720000000000000000000000000000000000000000000000000000000000'
),
steps AS (
  SELECT block_time AS effective_time, CAST(block_time AS DATE) AS effective_date, rate AS rate_per_second_ray,
         power(rate / 1e27, 31536000) - 1 AS ssr_apy
  FROM (SELECT *, row_number() OVER (PARTITION BY CAST(block_time AS DATE) ORDER BY block_time DESC, rate DESC) AS rn
        FROM rc WHERE block_date >= DATE '2024-09-01' AND block_time <= TIMESTAMP '2026-04-13 00:00:00')
  WHERE rn = 1
),
days AS (SELECT DATE '2024-09-01' + CAST(i AS INTEGER) AS day FROM range(DATE '2026-04-12' - DATE '2024-09-01' + 1) AS t(i)),
lk AS (SELECT d.day, max(s.effective_date) AS set_on FROM days d LEFT JOIN steps s ON s.effective_date <= d.day GROUP BY d.day)
SELECT lk.day, lk.set_on, s.ssr_apy FROM lk LEFT JOIN steps s ON s.effective_date = lk.set_on ORDER BY lk.day
