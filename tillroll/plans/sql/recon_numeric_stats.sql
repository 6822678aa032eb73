-- Count, min, max, sum and average of the numeric result columns per side.
WITH latest AS (
  SELECT run_id FROM revenue_versions GROUP BY run_id ORDER BY MAX(load_ts) DESC, run_id DESC LIMIT 1
), previous AS (
  SELECT run_id FROM revenue_versions GROUP BY run_id ORDER BY MAX(load_ts) DESC, run_id DESC LIMIT 1 OFFSET 1
),
l AS (SELECT region_id, category_id, total_revenue, avg_order_value, category_rank FROM revenue_versions
      WHERE run_id = (SELECT run_id FROM latest)),
r AS (SELECT region_id, category_id, total_revenue, avg_order_value, category_rank FROM revenue_versions
      WHERE run_id = (SELECT run_id FROM previous)),
u AS (SELECT 'left' AS side, * FROM l UNION ALL SELECT 'right', * FROM r)
SELECT c.column_name, c.side,
       COUNT(v) AS non_null, MIN(v) AS min_value, MAX(v) AS max_value, SUM(v) AS sum_value, AVG(v) AS avg_value
FROM (VALUES ('left', 'total_revenue'), ('left', 'avg_order_value'), ('left', 'category_rank'),
             ('right', 'total_revenue'), ('right', 'avg_order_value'), ('right', 'category_rank')) AS c(side, column_name)
LEFT JOIN (
  SELECT side, 'total_revenue' AS column_name, CAST(total_revenue AS DOUBLE) AS v FROM u
  UNION ALL SELECT side, 'avg_order_value', CAST(avg_order_value AS DOUBLE) FROM u
  UNION ALL SELECT side, 'category_rank', CAST(category_rank AS DOUBLE) FROM u
) x ON x.side = c.side AND x.column_name = c.column_name
GROUP BY c.column_name, c.side
