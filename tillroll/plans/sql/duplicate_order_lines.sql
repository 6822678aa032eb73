-- Order lines delivered more than once.
SELECT order_id, product_id, region_id, quantity, price, order_date, loaded_at, COUNT(*) AS copies
FROM order_lines GROUP BY ALL HAVING COUNT(*) > 1
