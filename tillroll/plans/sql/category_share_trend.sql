-- Monthly revenue per region and category with its share of the region's revenue that month.
WITH lines AS (
  SELECT product_id, region_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
         CASE WHEN abs(CAST(quantity AS DECIMAL(38,0)) * price) < 100000000
              THEN CAST(CAST(quantity AS DECIMAL(38,0)) * price AS DECIMAL(10,2)) END AS revenue
  FROM order_lines WHERE order_date IS NOT NULL
), monthly AS (
  SELECT l.region_id, l.month, p.category_id, CAST(SUM(l.revenue) AS DECIMAL(20,2)) AS total_revenue
  FROM lines l JOIN products p ON l.product_id = p.product_id JOIN regions r ON l.region_id = r.region_id
  GROUP BY l.region_id, p.category_id, l.month
)
SELECT region_id, month, category_id, total_revenue,
       CASE WHEN SUM(total_revenue) OVER (PARTITION BY region_id, month) <> 0
            THEN CAST(total_revenue AS DOUBLE) / CAST(SUM(total_revenue) OVER (PARTITION BY region_id, month) AS DOUBLE)
       END AS share
FROM monthly
