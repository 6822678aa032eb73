-- Order lines whose exact revenue does not fit DECIMAL(10,2).
SELECT order_id, product_id, quantity, price,
       CAST(CAST(quantity AS DECIMAL(38,0)) * price AS DECIMAL(21,2)) AS exact_revenue
FROM order_lines
WHERE abs(CAST(quantity AS DECIMAL(38,0)) * price) >= 100000000
