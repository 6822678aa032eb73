-- Every category of every region in the trailing 12 months before today, ranked.
WITH lines AS (
  SELECT order_id, product_id, region_id, order_date,
         CASE WHEN abs(CAST(quantity AS DECIMAL(38,0)) * price) < 100000000
              THEN CAST(CAST(quantity AS DECIMAL(38,0)) * price AS DECIMAL(10,2)) END AS revenue
  FROM order_lines
  WHERE order_date >= CAST(current_date - INTERVAL 12 MONTH AS DATE)
), joined AS (
  SELECT l.order_id, l.product_id, p.category_id, l.region_id, l.order_date, l.revenue
  FROM lines l JOIN products p ON l.product_id = p.product_id
               JOIN regions r ON l.region_id = r.region_id
),
totals AS (
  SELECT region_id, category_id, CAST(SUM(revenue) AS DECIMAL(20,2)) AS total_revenue,
         CASE WHEN COUNT(revenue) > 0 THEN CAST(CAST(
           (CASE WHEN SUM(revenue) < 0 THEN -1 ELSE 1 END)
           * ((abs(CAST(SUM(revenue) * 100 AS HUGEINT)) * 20000 + COUNT(revenue)) // (2 * COUNT(revenue)))
         AS DOUBLE) / 1000000 AS DECIMAL(14,6)) END AS avg_order_value
  FROM joined GROUP BY region_id, category_id
)
SELECT region_id, category_id, total_revenue, avg_order_value,
       CAST(rank() OVER (PARTITION BY region_id ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS category_rank
FROM totals
