-- 2023 product totals without null totals.
SELECT * FROM (SELECT product_id, SUM(CAST(sales AS DOUBLE)) AS total_sales
FROM product_sales WHERE sale_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
GROUP BY product_id) WHERE total_sales IS NOT NULL
