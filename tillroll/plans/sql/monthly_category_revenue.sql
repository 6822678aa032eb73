-- Monthly revenue and joined lines per region and category over the whole history.
WITH lines AS (
  SELECT product_id, region_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
         CASE WHEN abs(CAST(quantity AS DECIMAL(38,0)) * price) < 100000000
              THEN CAST(CAST(quantity AS DECIMAL(38,0)) * price AS DECIMAL(10,2)) END AS revenue
  FROM order_lines WHERE order_date IS NOT NULL
)
SELECT l.region_id, p.category_id, l.month, CAST(SUM(l.revenue) AS DECIMAL(20,2)) AS total_revenue,
       COUNT(*) AS lines
FROM lines l JOIN products p ON l.product_id = p.product_id JOIN regions r ON l.region_id = r.region_id
GROUP BY l.region_id, p.category_id, l.month
