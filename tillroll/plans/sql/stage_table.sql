-- Trailing-window order lines joined to product listings and regions, with revenue.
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
)
SELECT order_id, product_id, category_id, region_id, order_date, revenue FROM joined
