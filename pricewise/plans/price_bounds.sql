-- Search range and eligibility status of every current listing.
WITH cur AS (
  SELECT * FROM listing_rows
  WHERE asin IS NOT NULL AND regexp_replace(asin, '^\s+|\s+$', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY captured_at DESC, source_file DESC, line_no DESC) = 1
), typed AS (
  SELECT asin,
    CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(regexp_replace(product_original_price, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(regexp_replace(product_original_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS list
  FROM cur
), bounded AS (
  SELECT asin, price, list, greatest(0.6 * price, 0.4 * list) AS lo, least(1.3 * price, 1.2 * list) AS hi FROM typed
)
SELECT asin,
  CASE WHEN price IS NULL OR price = 0 THEN 'no_price'
       WHEN list IS NULL OR list = 0 THEN 'no_list_price'
       WHEN lo > hi THEN 'empty_range' ELSE 'ok' END AS status,
  CASE WHEN price IS NOT NULL AND list IS NOT NULL THEN lo END AS lo,
  CASE WHEN price IS NOT NULL AND list IS NOT NULL THEN hi END AS hi
FROM bounded
