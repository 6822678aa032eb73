-- Top 3 categories per region for every month start of 2023 to January 2025, from the lines that had arrived by then.
WITH months AS (
  SELECT CAST(m AS DATE) AS as_of FROM generate_series(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)
), joined AS (
  SELECT as_of, l.region_id, p.category_id,
         CASE WHEN abs(CAST(quantity AS DECIMAL(38,0)) * price) < 100000000
              THEN CAST(CAST(quantity AS DECIMAL(38,0)) * price AS DECIMAL(10,2)) END AS revenue
  FROM months JOIN order_lines l ON l.loaded_at < as_of AND l.order_date >= as_of - INTERVAL 12 MONTH
       JOIN products p ON l.product_id = p.product_id JOIN regions r ON l.region_id = r.region_id
), totals AS (
  SELECT as_of, region_id, category_id, CAST(SUM(revenue) AS DECIMAL(20,2)) AS total_revenue,
         CASE WHEN COUNT(revenue) > 0 THEN CAST(CAST(
           (CASE WHEN SUM(revenue) < 0 THEN -1 ELSE 1 END)
           * ((abs(CAST(SUM(revenue) * 100 AS HUGEINT)) * 20000 + COUNT(revenue)) // (2 * COUNT(revenue)))
         AS DOUBLE) / 1000000 AS DECIMAL(14,6)) END AS avg_order_value
  FROM joined GROUP BY ALL
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY as_of, region_id ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS category_rank FROM totals
)
SELECT * FROM ranked WHERE category_rank <= 3
