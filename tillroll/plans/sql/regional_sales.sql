-- Rows and amount per region partition of the delimited regional load.
WITH f AS (
  SELECT string_split(line, ',') AS parts FROM transaction_feed
), fields AS (
  SELECT CASE WHEN parts[1] <> '\N' THEN regexp_replace(parts[1], '^\s+|\s+$', '', 'g') END AS tid_raw,
         CASE WHEN len(parts) >= 2 AND parts[2] <> '\N' THEN parts[2] END AS sale_date,
         CASE WHEN len(parts) >= 3 AND parts[3] <> '\N' THEN regexp_replace(parts[3], '^\s+|\s+$', '', 'g') END AS cid_raw,
         CASE WHEN len(parts) >= 4 AND parts[4] <> '\N' THEN regexp_replace(parts[4], '^\s+|\s+$', '', 'g') END AS amt_raw
  FROM f
), typed AS (
  SELECT CASE WHEN regexp_full_match(tid_raw, '[+-]?[0-9]+') THEN TRY_CAST(tid_raw AS BIGINT) END AS sale_id,
         sale_date,
         CASE WHEN regexp_full_match(cid_raw, '[+-]?[0-9]+') THEN TRY_CAST(cid_raw AS BIGINT) END AS customer_id,
         CASE WHEN regexp_full_match(amt_raw, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND NOT isinf(TRY_CAST(amt_raw AS DOUBLE)) THEN TRY_CAST(amt_raw AS DOUBLE) END AS sale_amount
  FROM fields
)
SELECT CASE WHEN customer_id IN (1, 2) THEN 'north_america' ELSE 'europe' END AS region,
       COUNT(*) AS total_sales, SUM(sale_amount) AS total_amount
FROM typed GROUP BY 1
