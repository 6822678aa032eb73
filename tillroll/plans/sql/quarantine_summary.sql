-- Rejected feed lines per delivery file and reason.
WITH checked AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS p FROM transaction_feed
), typed AS (
  SELECT file_name, line_no, len(p) AS n,
         CASE WHEN regexp_full_match(p[1], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(p[1]) AS BIGINT) END AS tid,
         CASE WHEN regexp_full_match(p[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p[2], '%Y-%m-%d') END AS tdate,
         CASE WHEN regexp_full_match(p[3], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(p[3]) AS BIGINT) END AS cid,
         CASE WHEN regexp_full_match(p[4], '-?[0-9]+(\.[0-9]+)?') AND NOT isinf(TRY_CAST(p[4] AS DOUBLE))
              THEN TRY_CAST(p[4] AS DOUBLE) END AS amount
  FROM checked
), reasons AS (
  SELECT file_name, line_no,
         CASE WHEN n <> 4 THEN 'expected 4 fields, found ' || CAST(n AS VARCHAR)
              WHEN tid IS NULL THEN 'bad transaction_id'
              WHEN tdate IS NULL THEN 'bad transaction_date'
              WHEN cid IS NULL THEN 'bad customer_id'
              WHEN amount IS NULL THEN 'bad amount' END AS reason
  FROM typed
)
SELECT file_name, reason, COUNT(*) AS lines, MIN(line_no) AS first_line_no
FROM reasons WHERE reason IS NOT NULL GROUP BY file_name, reason
