-- The ten most deeply discounted current listings of each category.
WITH cur AS (
  SELECT * FROM listing_rows
  WHERE asin IS NOT NULL AND regexp_replace(asin, '^\s+|\s+$', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY captured_at DESC, source_file DESC, line_no DESC) = 1
), typed AS (
  SELECT asin, category_id,
    CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(regexp_replace(product_original_price, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(regexp_replace(product_original_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS list
  FROM cur
), eligible AS (
  SELECT *, (list - price) / list * 100 AS discount_percentage FROM typed WHERE price > 0 AND list > 0
)
SELECT category_id, CAST(rank AS INTEGER) AS rank, asin, price, list AS list_price, discount_percentage FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY discount_percentage DESC, asin ASC) AS rank
  FROM eligible) WHERE rank <= 10
