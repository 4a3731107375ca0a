-- Published rows, distinct lines, distinct products and lines without a product key.
WITH lines AS (
  SELECT DISTINCT source_file, line_no, asin FROM listing_rows
)
SELECT
  (SELECT COUNT(*) FROM listing_rows) AS rows,
  COUNT(*) AS lines,
  COUNT(DISTINCT CASE WHEN asin IS NOT NULL AND regexp_replace(asin, '^\s+|\s+$', '', 'g') <> '' THEN asin END) AS products,
  COUNT(CASE WHEN asin IS NULL OR regexp_replace(asin, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS missing_asin
FROM lines
