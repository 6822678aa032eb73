-- Canonical product codes stored under two or more spellings.
SELECT upper(regexp_replace(product_id, '^\s+|\s+$', '', 'g')) AS canonical_code,
       COUNT(DISTINCT product_id) AS spellings, COUNT(*) AS rows
FROM product_sales WHERE product_id IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT product_id) >= 2
