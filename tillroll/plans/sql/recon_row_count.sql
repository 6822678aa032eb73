-- Row counts of the newest run (left) and the run before it (right).
WITH latest AS (
  SELECT run_id FROM revenue_versions GROUP BY run_id ORDER BY MAX(load_ts) DESC, run_id DESC LIMIT 1
), previous AS (
  SELECT run_id FROM revenue_versions GROUP BY run_id ORDER BY MAX(load_ts) DESC, run_id DESC LIMIT 1 OFFSET 1
),
l AS (SELECT region_id, category_id, total_revenue, avg_order_value, category_rank FROM revenue_versions
      WHERE run_id = (SELECT run_id FROM latest)),
r AS (SELECT region_id, category_id, total_revenue, avg_order_value, category_rank FROM revenue_versions
      WHERE run_id = (SELECT run_id FROM previous))
SELECT (SELECT COUNT(*) FROM l) AS left_rows, (SELECT COUNT(*) FROM r) AS right_rows,
       (SELECT COUNT(*) FROM l) = (SELECT COUNT(*) FROM r) AS row_count_match
