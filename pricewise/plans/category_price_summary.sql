-- Per category of the current listings: counts, mean/median/min/max price and the discounted share.
WITH cur AS (
  SELECT * FROM listing_rows
  WHERE asin IS NOT NULL AND regexp_replace(asin, '^\s+|\s+$', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY captured_at DESC, source_file DESC, line_no DESC) = 1
), typed AS (
  SELECT category_id,
    CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(regexp_replace(product_original_price, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(regexp_replace(product_original_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS list
  FROM cur
)
SELECT t.category_id, c.category_name,
  COUNT(*) AS listings,
  COUNT(CASE WHEN price > 0 THEN 1 END) AS priced,
  AVG(CASE WHEN price > 0 THEN price END) AS mean_price,
  quantile_cont(CASE WHEN price > 0 THEN price END, 0.5) AS median_price,
  MIN(CASE WHEN price > 0 THEN price END) AS min_price,
  MAX(CASE WHEN price > 0 THEN price END) AS max_price,
  CAST(COUNT(CASE WHEN list > 0 AND price > 0 AND price < list THEN 1 END) AS DOUBLE)
    / NULLIF(COUNT(CASE WHEN list > 0 AND price > 0 THEN 1 END), 0) AS discounted_share
FROM typed t LEFT JOIN catalog_categories c ON t.category_id = c.category_id
GROUP BY t.category_id, c.category_name
