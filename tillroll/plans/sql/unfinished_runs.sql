-- Runs that started but never logged an end.
WITH r AS (
  SELECT regexp_replace(process_name, '^''+|''+$', '', 'g') AS process_name, run_id, status, log_ts, message
  FROM (SELECT DISTINCT * FROM control_log)
), s AS (
  SELECT process_name, run_id, MIN(log_ts) AS started_at, MAX(log_ts) AS ended_at,
         CAST(epoch_us(MAX(log_ts)) - epoch_us(MIN(log_ts)) AS DOUBLE) / 1000000 AS duration_seconds,
         CASE WHEN bool_or(status = 'FAILED') THEN 'FAILED'
              WHEN bool_or(status = 'SUCCESS' AND starts_with(message, 'Process completed')) THEN 'SUCCESS'
              ELSE 'INCOMPLETE' END AS final_status,
         MAX(CAST(NULLIF(regexp_extract(message, '^Filtered sales: ([0-9]+) records', 1), '') AS BIGINT)) AS rows_processed,
         MAX(CASE WHEN status = 'SUCCESS' AND starts_with(message, 'Process completed')
                  THEN CAST(NULLIF(regexp_extract(message, 'Records: ([0-9]+)', 1), '') AS BIGINT) END) AS rows_written,
         COUNT(*) AS log_rows
  FROM r GROUP BY process_name, run_id
)
SELECT r.process_name, r.run_id, MIN(r.log_ts) AS started_at, MAX(r.log_ts) AS last_ts,
       arg_min(r.message, (-epoch_us(r.log_ts), r.message)) AS last_message
FROM r JOIN s ON r.process_name = s.process_name AND r.run_id = s.run_id
WHERE s.final_status = 'INCOMPLETE'
GROUP BY r.process_name, r.run_id
