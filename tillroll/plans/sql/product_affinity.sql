-- Pairs of products that at least 20 orders contain, with their lift over chance.
WITH c AS (
  SELECT DISTINCT order_id, product_id FROM order_lines
), n AS (
  SELECT product_id, COUNT(*) AS orders FROM c GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
  FROM c a JOIN c b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL HAVING COUNT(*) >= 20
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM order_lines)
         / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b
