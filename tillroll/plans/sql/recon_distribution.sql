-- Count of each category_id per side.
WITH latest AS (
  SELECT run_id FROM revenue_versions GROUP BY run_id ORDER BY MAX(load_ts) DESC, run_id DESC LIMIT 1
), previous AS (
  SELECT run_id FROM revenue_versions GROUP BY run_id ORDER BY MAX(load_ts) DESC, run_id DESC LIMIT 1 OFFSET 1
),
l AS (SELECT region_id, category_id, total_revenue, avg_order_value, category_rank FROM revenue_versions
      WHERE run_id = (SELECT run_id FROM latest)),
r AS (SELECT region_id, category_id, total_revenue, avg_order_value, category_rank FROM revenue_versions
      WHERE run_id = (SELECT run_id FROM previous))
SELECT value, CAST(SUM(lc) AS BIGINT) AS left_count, CAST(SUM(rc) AS BIGINT) AS right_count FROM (
  SELECT category_id AS value, 1 AS lc, 0 AS rc FROM l UNION ALL SELECT category_id, 0, 1 FROM r)
GROUP BY value
