-- Validated transactions stored in buckets, read back.
WITH checked AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS p FROM transaction_feed
), typed AS (
  SELECT file_name, line_no,
         CASE WHEN len(p) = 4 AND regexp_full_match(p[1], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(p[1]) AS BIGINT) END AS transaction_id,
         CASE WHEN len(p) = 4 AND regexp_full_match(p[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(p[2], '%Y-%m-%d') AS DATE) END AS transaction_date,
         CASE WHEN len(p) = 4 AND regexp_full_match(p[3], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(p[3]) AS BIGINT) END AS customer_id,
         CASE WHEN len(p) = 4 AND regexp_full_match(p[4], '-?[0-9]+(\.[0-9]+)?') AND NOT isinf(TRY_CAST(p[4] AS DOUBLE))
              THEN TRY_CAST(p[4] AS DOUBLE) END AS amount
  FROM checked
), valid AS (
  SELECT * FROM typed WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
                        AND customer_id IS NOT NULL AND amount IS NOT NULL
), tx AS (
  SELECT transaction_id, arg_max(transaction_date, (file_name, line_no)) AS transaction_date,
         arg_max(customer_id, (file_name, line_no)) AS customer_id, arg_max(amount, (file_name, line_no)) AS amount,
         arg_max(file_name, (file_name, line_no)) AS file_name, arg_max(line_no, (file_name, line_no)) AS line_no
  FROM valid GROUP BY transaction_id
)
SELECT transaction_id, transaction_date, customer_id, amount FROM tx
