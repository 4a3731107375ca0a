-- Discount from list price in percent per distinct line, 0 when not finite.
WITH lines AS (SELECT DISTINCT source_file, line_no, product_price, product_original_price FROM listing_rows),
typed AS (
  SELECT source_file, line_no,
    CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(regexp_replace(product_original_price, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(regexp_replace(product_original_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS list
  FROM lines
)
SELECT source_file, line_no,
  CASE WHEN list IS NULL OR price IS NULL OR list = 0 THEN 0.0 ELSE (list - price) / list * 100 END AS discount_percentage
FROM typed
