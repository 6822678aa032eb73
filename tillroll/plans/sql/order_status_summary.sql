-- Distinct orders per month of clean ISO order dates and folded status.
SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                     THEN try_strptime(order_date, '%Y-%m-%d') END) AS DATE) AS month,
       upper(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) AS status,
       COUNT(*) AS orders
FROM (SELECT DISTINCT * FROM shop_orders)
GROUP BY ALL
