-- Rows of product_sales in 2023 and whether the range is empty.
SELECT DATE '2023-01-01' AS start_date, DATE '2023-12-31' AS end_date,
       COUNT(*) FILTER (WHERE sale_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31') AS rows_in_range,
       COUNT(*) FILTER (WHERE sale_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31') = 0 AS empty
FROM product_sales
