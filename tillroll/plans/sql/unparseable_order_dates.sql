-- Order date strings that are not clean ISO dates, by digit shape.
SELECT regexp_replace(order_date, '[0-9]', '9', 'g') AS shape, COUNT(*) AS rows, MIN(order_date) AS example
FROM shop_orders
WHERE (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(order_date, '%Y-%m-%d') END) IS NULL
GROUP BY 1
