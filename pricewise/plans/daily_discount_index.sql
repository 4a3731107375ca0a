-- Mean discount from list price per category and capture day over distinct lines.
WITH lines AS (
  SELECT DISTINCT source_file, line_no, category_id, captured_at, product_price, product_original_price FROM listing_rows
), typed AS (
  SELECT category_id, CAST(captured_at AS DATE) AS day,
    CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(regexp_replace(product_original_price, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(regexp_replace(product_original_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS list
  FROM lines
)
SELECT category_id, day, COUNT(*) AS lines, AVG((list - price) / list * 100) AS mean_discount
FROM typed WHERE price > 0 AND list > 0 GROUP BY category_id, day
