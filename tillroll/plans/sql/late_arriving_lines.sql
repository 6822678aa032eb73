-- Per load day: lines, lines loaded more than one day after their order date, worst delay.
SELECT CAST(loaded_at AS DATE) AS load_date, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE date_diff('day', order_date, CAST(loaded_at AS DATE)) > 1) AS late_lines,
       CAST(MAX(date_diff('day', order_date, CAST(loaded_at AS DATE))) AS INTEGER) AS max_delay_days
FROM order_lines GROUP BY 1
