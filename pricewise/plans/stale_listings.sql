-- Current listings last captured more than seven days before the newest capture of their category.
WITH newest AS (
  SELECT category_id, max(captured_at) AS newest_captured_at FROM listing_rows GROUP BY category_id
),
latest AS (
  SELECT asin, category_id, captured_at AS last_captured_at
  FROM listing_rows WHERE trim(asin) <> ''
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY captured_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT asin, category_id, last_captured_at, newest_captured_at,
  CAST(floor(epoch(newest_captured_at - last_captured_at) / 86400) AS INTEGER) AS days_behind
FROM latest JOIN newest USING (category_id)
WHERE newest_captured_at - last_captured_at > INTERVAL 168 HOURS
