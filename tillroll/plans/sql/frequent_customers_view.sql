-- Frequent-customers view as queried after creation.
SELECT c.customer_name, COUNT(o.order_id) AS total_orders
FROM shop_customers c JOIN shop_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_name HAVING COUNT(o.order_id) > 1
