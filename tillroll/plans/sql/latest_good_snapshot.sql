-- The newest snapshot whose run completed successfully.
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
), good AS (
  SELECT v.run_id, MAX(v.load_ts) AS ts FROM revenue_versions v
  WHERE v.run_id IN (SELECT run_id FROM s WHERE final_status = 'SUCCESS') GROUP BY v.run_id
), chosen AS (SELECT run_id FROM good ORDER BY ts DESC, run_id DESC LIMIT 1)
SELECT DISTINCT run_id, region_id, category_id, total_revenue, avg_order_value, category_rank, load_ts
FROM revenue_versions WHERE run_id = (SELECT run_id FROM chosen)
