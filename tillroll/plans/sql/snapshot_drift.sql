-- Categories that moved between each successful run and the successful run before it.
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
), runs AS (
  SELECT run_id, MAX(load_ts) AS ts FROM revenue_versions
  WHERE run_id IN (SELECT run_id FROM s WHERE final_status = 'SUCCESS') GROUP BY run_id
), pairs AS (
  SELECT run_id, LAG(run_id) OVER (ORDER BY ts, run_id) AS previous_run_id FROM runs
), rows AS (
  SELECT DISTINCT run_id, region_id, category_id, category_rank, total_revenue FROM revenue_versions
), after_rows AS (
  SELECT p.run_id, p.previous_run_id, r.region_id, r.category_id, r.category_rank, r.total_revenue
  FROM pairs p JOIN rows r ON r.run_id = p.run_id WHERE p.previous_run_id IS NOT NULL
), before_rows AS (
  SELECT p.run_id, p.previous_run_id, r.region_id, r.category_id, r.category_rank, r.total_revenue
  FROM pairs p JOIN rows r ON r.run_id = p.previous_run_id
), paired AS (
  SELECT COALESCE(a.run_id, b.run_id) AS run_id, COALESCE(a.previous_run_id, b.previous_run_id) AS previous_run_id,
         COALESCE(a.region_id, b.region_id) AS region_id, COALESCE(a.category_id, b.category_id) AS category_id,
         b.category_rank AS rank_before, a.category_rank AS rank_after,
         b.total_revenue AS revenue_before, a.total_revenue AS revenue_after,
         CASE WHEN b.run_id IS NULL THEN 'entered' WHEN a.run_id IS NULL THEN 'left'
              WHEN a.category_rank < b.category_rank THEN 'up' WHEN a.category_rank > b.category_rank THEN 'down'
              ELSE 'same' END AS change,
         CASE WHEN b.total_revenue <> 0
              THEN CAST(a.total_revenue - b.total_revenue AS DOUBLE) / abs(CAST(b.total_revenue AS DOUBLE)) END AS revenue_change
  FROM after_rows a FULL OUTER JOIN before_rows b
    ON a.run_id = b.run_id AND a.region_id = b.region_id AND a.category_id = b.category_id
)
SELECT * FROM paired
WHERE change <> 'same' OR abs(revenue_change) > 0.1
   OR (revenue_change IS NULL AND revenue_after IS DISTINCT FROM revenue_before)
