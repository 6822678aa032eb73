-- Revenue and rank per region and category, with and without lines at over 100 times the product's usual price.
WITH counts AS (
  SELECT product_id, price, COUNT(*) AS n FROM order_lines WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY ALL
), running AS (
  SELECT *, SUM(n) OVER (PARTITION BY product_id ORDER BY price) AS upto, SUM(n) OVER (PARTITION BY product_id) AS everything FROM counts
), usual AS (
  SELECT product_id, MIN(price) AS usual FROM running WHERE 2 * upto >= everything GROUP BY product_id
), joined AS (
  SELECT l.region_id, p.category_id, coalesce(l.price > 100 * CAST(u.usual AS DECIMAL(20,2)), false) AS suspect,
         CASE WHEN abs(CAST(quantity AS DECIMAL(38,0)) * price) < 100000000
              THEN CAST(CAST(quantity AS DECIMAL(38,0)) * price AS DECIMAL(10,2)) END AS revenue
  FROM order_lines l JOIN products p USING (product_id) JOIN regions r ON l.region_id = r.region_id
       LEFT JOIN usual u ON u.product_id = l.product_id
), totals AS (
  SELECT region_id, category_id, CAST(SUM(revenue) AS DECIMAL(20,2)) AS total_revenue, COUNT_IF(suspect) AS suspect_lines,
         CAST(SUM(revenue) FILTER (NOT suspect) AS DECIMAL(20,2)) AS clean_revenue
  FROM joined GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY region_id ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(rank() OVER (PARTITION BY region_id ORDER BY clean_revenue DESC NULLS LAST) AS INTEGER) AS clean_rank
FROM totals
