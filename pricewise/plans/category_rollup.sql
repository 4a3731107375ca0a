-- Current listings and their mean positive price per category, per department and for the whole catalog.
WITH cur AS (
  SELECT * FROM listing_rows
  WHERE asin IS NOT NULL AND regexp_replace(asin, '^\s+|\s+$', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY captured_at DESC, source_file DESC, line_no DESC) = 1
), priced AS (
  SELECT category_id,
    CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
  FROM cur
), tagged AS (
  SELECT p.category_id,
    CASE WHEN c.category_id IS NULL THEN 'unknown'
         WHEN c.parent_category_id IS NULL THEN c.category_name
         ELSE d.category_name END AS department,
    p.price
  FROM priced p
  LEFT JOIN catalog_categories c ON p.category_id = c.category_id
  LEFT JOIN catalog_categories d ON c.parent_category_id = d.category_id
)
SELECT
  CASE GROUPING(department, category_id) WHEN 0 THEN 'category' WHEN 1 THEN 'department' ELSE 'all' END AS level,
  CASE WHEN GROUPING(department) = 0 THEN department END AS department,
  CASE WHEN GROUPING(category_id) = 0 THEN category_id END AS category_id,
  COUNT(*) AS listings,
  AVG(CASE WHEN price > 0 THEN price END) AS mean_price
FROM tagged
GROUP BY ROLLUP (department, category_id)
