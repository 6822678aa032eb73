-- Snapshots of runs not completed successfully, or stored more than once.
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
), st AS (
  SELECT run_id, arg_max(final_status, CASE final_status WHEN 'SUCCESS' THEN 3 WHEN 'FAILED' THEN 2 ELSE 1 END) AS log_status
  FROM s GROUP BY run_id
), per_run AS (
  SELECT run_id, COUNT(*) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM revenue_versions d WHERE d.run_id = v.run_id)) AS distinct_rows
  FROM revenue_versions v GROUP BY run_id
)
SELECT p.run_id, p.rows, p.distinct_rows, st.log_status
FROM per_run p LEFT JOIN st ON p.run_id = st.run_id
WHERE st.log_status IS NULL OR st.log_status <> 'SUCCESS' OR p.rows <> p.distinct_rows
