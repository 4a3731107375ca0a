-- Products published with more than one price on the same capture day.
WITH lines AS (
  SELECT DISTINCT source_file, line_no, asin, captured_at, product_price FROM listing_rows
), typed AS (
  SELECT asin, CAST(captured_at AS DATE) AS day,
    CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
  FROM lines WHERE asin IS NOT NULL AND regexp_replace(asin, '^\s+|\s+$', '', 'g') <> ''
)
SELECT asin, day, COUNT(*) AS lines, COUNT(DISTINCT price) AS prices, MIN(price) AS min_price, MAX(price) AS max_price
FROM typed WHERE price IS NOT NULL GROUP BY asin, day HAVING COUNT(DISTINCT price) >= 2
