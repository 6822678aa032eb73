-- Top 5 products by revenue per region in the trailing 12 months, ties kept.
WITH lines AS (
  SELECT l.product_id, l.region_id,
         CASE WHEN abs(CAST(quantity AS DECIMAL(38,0)) * price) < 100000000
              THEN CAST(CAST(quantity AS DECIMAL(38,0)) * price AS DECIMAL(10,2)) END AS revenue
  FROM order_lines l JOIN regions r ON l.region_id = r.region_id
  WHERE order_date >= CAST(current_date - INTERVAL 12 MONTH AS DATE)
), totals AS (
  SELECT region_id, product_id, CAST(SUM(revenue) AS DECIMAL(20,2)) AS total_revenue
  FROM lines GROUP BY region_id, product_id
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY region_id ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS product_rank
  FROM totals
)
SELECT region_id, product_id, total_revenue, product_rank FROM ranked WHERE product_rank <= 5
