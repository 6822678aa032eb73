-- Lines lost and multiplied by the product and region joins.
WITH p AS (SELECT product_id, COUNT(*) AS n FROM products GROUP BY product_id),
     r AS (SELECT region_id, COUNT(*) AS n FROM regions GROUP BY region_id)
SELECT 'products' AS dimension, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE p.n IS NULL) AS unmatched_lines,
       (SELECT COUNT(*) FROM p WHERE n > 1) AS duplicate_keys,
       CAST(COALESCE(SUM(p.n - 1), 0) AS BIGINT) AS extra_rows
FROM order_lines l LEFT JOIN p ON l.product_id = p.product_id
UNION ALL
SELECT 'regions', COUNT(*), COUNT(*) FILTER (WHERE r.n IS NULL),
       (SELECT COUNT(*) FROM r WHERE n > 1), CAST(COALESCE(SUM(r.n - 1), 0) AS BIGINT)
FROM order_lines l LEFT JOIN r ON l.region_id = r.region_id
