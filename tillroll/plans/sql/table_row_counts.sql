-- Row count of each input table of a top-categories run.
SELECT 'order_lines' AS table_name, COUNT(*) AS row_count FROM order_lines
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'regions', COUNT(*) FROM regions
