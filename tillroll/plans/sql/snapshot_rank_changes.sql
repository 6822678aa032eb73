-- Category movements between the run before the newest and the newest run.
WITH latest AS (
  SELECT run_id FROM revenue_versions GROUP BY run_id ORDER BY MAX(load_ts) DESC, run_id DESC LIMIT 1
), previous AS (
  SELECT run_id FROM revenue_versions GROUP BY run_id ORDER BY MAX(load_ts) DESC, run_id DESC LIMIT 1 OFFSET 1
),
b AS (SELECT DISTINCT region_id, category_id, category_rank, total_revenue FROM revenue_versions
      WHERE run_id = (SELECT run_id FROM previous)),
a AS (SELECT DISTINCT region_id, category_id, category_rank, total_revenue FROM revenue_versions
      WHERE run_id = (SELECT run_id FROM latest))
SELECT COALESCE(b.region_id, a.region_id) AS region_id, COALESCE(b.category_id, a.category_id) AS category_id,
       b.category_rank AS rank_before, a.category_rank AS rank_after,
       b.total_revenue AS revenue_before, a.total_revenue AS revenue_after,
       CASE WHEN b.region_id IS NULL THEN 'entered' WHEN a.region_id IS NULL THEN 'left'
            WHEN a.category_rank < b.category_rank THEN 'up' WHEN a.category_rank > b.category_rank THEN 'down'
            ELSE 'same' END AS change
FROM b FULL OUTER JOIN a ON b.region_id = a.region_id AND b.category_id = a.category_id
