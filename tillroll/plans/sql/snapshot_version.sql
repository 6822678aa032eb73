-- Stored rows of the newest run.
WITH latest AS (
  SELECT run_id FROM revenue_versions GROUP BY run_id ORDER BY MAX(load_ts) DESC, run_id DESC LIMIT 1
), previous AS (
  SELECT run_id FROM revenue_versions GROUP BY run_id ORDER BY MAX(load_ts) DESC, run_id DESC LIMIT 1 OFFSET 1
)
SELECT region_id, category_id, total_revenue, avg_order_value, category_rank, load_ts
FROM revenue_versions WHERE run_id = (SELECT run_id FROM latest)
