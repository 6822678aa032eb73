-- Daily revenue per region from lines loaded within 7 days of lateness.
WITH l AS (
  SELECT o.region_id, o.order_date,
         o.loaded_at < CAST(o.order_date + INTERVAL 8 DAY AS TIMESTAMP) AS on_time,
         CASE WHEN abs(CAST(quantity AS DECIMAL(38,0)) * price) < 100000000
              THEN CAST(CAST(quantity AS DECIMAL(38,0)) * price AS DECIMAL(10,2)) END AS revenue
  FROM order_lines o JOIN regions r ON o.region_id = r.region_id
  WHERE o.order_date IS NOT NULL
)
SELECT region_id, order_date, CAST(SUM(revenue) FILTER (WHERE on_time) AS DECIMAL(20,2)) AS revenue,
       COUNT(*) FILTER (WHERE on_time) AS lines, COUNT(*) FILTER (WHERE NOT on_time) AS late_dropped
FROM l GROUP BY region_id, order_date HAVING COUNT(*) FILTER (WHERE on_time) > 0
