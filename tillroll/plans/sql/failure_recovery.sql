-- Each failed run's failing step, last finished step, and the first successful run that started after it.
WITH r AS (
  SELECT regexp_replace(process_name, '^''+|''+$', '', 'g') AS process_name, run_id, status, log_ts, message
  FROM (SELECT DISTINCT * FROM control_log)
), s AS (
  SELECT process_name, run_id, MIN(log_ts) AS started_at, MAX(log_ts) AS ended_at, bool_or(status = 'FAILED') AS failed,
         bool_or(status = 'SUCCESS' AND starts_with(message, 'Process completed')) AS completed
  FROM r GROUP BY ALL
), f AS (
  SELECT process_name, run_id, arg_min(log_ts, (log_ts, message)) AS failed_at, arg_min(message, (log_ts, message)) AS message
  FROM r WHERE status = 'FAILED' GROUP BY ALL
), l AS (
  SELECT process_name, run_id, arg_min(step, (-epoch_us(log_ts), step)) AS last_step
  FROM (SELECT *, regexp_extract(message, '^([^:]+): [0-9]+ records$', 1) AS step FROM r WHERE status = 'SUCCESS')
  WHERE step <> '' GROUP BY ALL
), n AS (
  SELECT f.process_name, f.run_id, arg_min(s.run_id, (s.started_at, s.run_id)) AS recovered_by,
         arg_min(s.ended_at, (s.started_at, s.run_id)) AS up_at
  FROM f JOIN s ON s.process_name = f.process_name AND s.started_at > f.failed_at AND s.completed AND NOT s.failed GROUP BY ALL
)
SELECT f.process_name, f.run_id, failed_at,
       CASE WHEN regexp_matches(message, '^Error [^:]*:') THEN regexp_extract(message, '^Error ([^:]*):', 1) END AS failed_step,
       last_step, recovered_by, CAST(epoch_us(up_at) - epoch_us(failed_at) AS DOUBLE) / 3600000000 AS hours_down
FROM f LEFT JOIN l USING (process_name, run_id) LEFT JOIN n USING (process_name, run_id)
