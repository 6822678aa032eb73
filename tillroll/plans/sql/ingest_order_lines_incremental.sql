-- The curated table holds each distinct order line once.
SELECT DISTINCT order_id, product_id, region_id, quantity, price, order_date, loaded_at FROM order_lines
