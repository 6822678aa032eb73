-- Each order with its customer's name and city and the order status.
SELECT c.customer_name, c.customer_city, o.order_id, o.order_status
FROM shop_customers c JOIN shop_orders o ON c.customer_id = o.customer_id
