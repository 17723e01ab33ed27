-- Every valid rate-setting call, decoded.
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
)
SELECT tx_hash, trace_address, block_time, block_date, block_number, rate AS rate_per_second_ray FROM rc
