-- Whether the two versions hold the same bag of rows; null when counts differ.
WITH latest AS (
  SELECT run_id FROM revenue_versions GROUP BY run_id ORDER BY MAX(load_ts) DESC, run_id DESC LIMIT 1
), previous AS (
  SELECT run_id FROM revenue_versions GROUP BY run_id ORDER BY MAX(load_ts) DESC, run_id DESC LIMIT 1 OFFSET 1
),
l AS (SELECT region_id, category_id, total_revenue, avg_order_value, category_rank FROM revenue_versions
      WHERE run_id = (SELECT run_id FROM latest)),
r AS (SELECT region_id, category_id, total_revenue, avg_order_value, category_rank FROM revenue_versions
      WHERE run_id = (SELECT run_id FROM previous)),
d AS (
  SELECT SUM(w) AS diff FROM (SELECT *, 1 AS w FROM l UNION ALL SELECT *, -1 AS w FROM r)
  GROUP BY region_id, category_id, total_revenue, avg_order_value, category_rank
)
SELECT CASE WHEN (SELECT COUNT(*) FROM l) = (SELECT COUNT(*) FROM r)
            THEN (SELECT COUNT(*) FROM d WHERE diff <> 0) = 0 END AS data_match
