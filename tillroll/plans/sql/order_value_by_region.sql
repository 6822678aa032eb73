-- Distinct orders, revenue and revenue per order per region in the trailing 12 months.
WITH lines AS (
  SELECT l.order_id, l.region_id,
         CASE WHEN abs(CAST(quantity AS DECIMAL(38,0)) * price) < 100000000
              THEN CAST(CAST(quantity AS DECIMAL(38,0)) * price AS DECIMAL(10,2)) END AS revenue
  FROM order_lines l JOIN regions r ON l.region_id = r.region_id
  WHERE order_date >= CAST(current_date - INTERVAL 12 MONTH AS DATE)
)
SELECT region_id, COUNT(DISTINCT order_id) AS orders, CAST(SUM(revenue) AS DECIMAL(20,2)) AS total_revenue,
       CAST(SUM(revenue) AS DOUBLE) / COUNT(DISTINCT order_id) AS avg_order_revenue
FROM lines GROUP BY region_id
