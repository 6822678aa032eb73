-- Known customers with more than one distinct order, counted per id.
SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders
FROM shop_orders
WHERE customer_id IN (SELECT customer_id FROM shop_customers) AND order_id IS NOT NULL
GROUP BY customer_id HAVING COUNT(DISTINCT order_id) > 1
