-- Setter calls on the rate contract that do not count, with the first reason.
-- Plain DuckDB statement over the source tables, compared with the Spark report in tests.
WITH c AS (
  SELECT tx_hash, trace_address, timezone('UTC', block_time) AS block_time, octet_length(input) AS input_length, success,
         substr(hex(input), 9, 64) AS key_hex
  FROM contract_calls
  WHERE hex(to_address) = '5E1F0C2A9B7D4E3F8A6C1B0D2E4F6A8C9B7D5E3F' AND octet_length(input) >= 4
    AND substr(hex(input), 1, 8) = '29AE8114'
)
SELECT tx_hash, trace_address, block_time, CAST(input_length AS INTEGER) AS input_length,
       CASE WHEN NOT success THEN 'failed' WHEN input_length < 68 THEN 'short' ELSE 'other_key' END AS reason
FROM c
WHERE NOT success OR input_length < 68 OR key_hex <> '7373720000000000000000000000000000000000000000000000000000000000'
