-- Products by their part in total revenue: A below 80%, B below 95%, C the rest; lines with mistaken prices left out.
WITH counts AS (
  SELECT product_id, price, COUNT(*) AS n FROM order_lines WHERE price IS NOT NULL GROUP BY ALL
), running AS (
  SELECT *, SUM(n) OVER (PARTITION BY product_id ORDER BY price) AS upto, SUM(n) OVER (PARTITION BY product_id) AS everything FROM counts
), usual AS (
  SELECT product_id, MIN(price) AS usual FROM running WHERE 2 * upto >= everything GROUP BY product_id
), revenue AS (
  SELECT l.product_id, CAST(SUM(CASE WHEN abs(CAST(quantity AS DECIMAL(38,0)) * price) < 100000000
                                     THEN CAST(CAST(quantity AS DECIMAL(38,0)) * price AS DECIMAL(10,2)) END)
                            FILTER (NOT coalesce(price > 100 * CAST(usual AS DECIMAL(20,2)), false)) AS DECIMAL(20,2)) AS revenue
  FROM order_lines l LEFT JOIN usual u ON u.product_id = l.product_id GROUP BY l.product_id
), placed AS (
  SELECT *, coalesce(SUM(revenue) FILTER (revenue > 0) OVER (), 0) AS everything,
         coalesce(SUM(revenue) FILTER (revenue > 0) OVER (ORDER BY revenue DESC NULLS LAST RANGE UNBOUNDED PRECEDING)
                  - SUM(revenue) FILTER (revenue > 0) OVER (PARTITION BY revenue), 0) AS larger
  FROM revenue
)
SELECT product_id, revenue, CAST(CASE WHEN revenue > 0 THEN larger ELSE everything END AS DECIMAL(20,2)) AS revenue_above,
       CASE WHEN revenue > 0 AND 100 * larger < 80 * everything THEN 'A'
            WHEN revenue > 0 AND 100 * larger < 95 * everything THEN 'B' ELSE 'C' END AS abc_class
FROM placed
