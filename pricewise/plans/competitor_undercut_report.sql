-- Per category and day, listings whose lowest competing offer is below their own price.
WITH latest AS (
  SELECT asin, category_id, CAST(captured_at AS DATE) AS day,
    TRY_CAST(trim(product_price) AS DOUBLE) AS price, TRY_CAST(trim(product_minimum_offer_price) AS DOUBLE) AS offer
  FROM listing_rows WHERE trim(asin) <> ''
  QUALIFY row_number() OVER (PARTITION BY asin, CAST(captured_at AS DATE) ORDER BY captured_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT category_id, day, count(*) AS listings,
  count(*) FILTER (price > 0 AND offer > 0) AS compared,
  count(*) FILTER (price > 0 AND offer > 0 AND offer < price) AS undercut,
  count(*) FILTER (price > 0 AND offer > 0 AND offer < price) / nullif(count(*) FILTER (price > 0 AND offer > 0), 0) AS undercut_share,
  avg(price - offer) FILTER (price > 0 AND offer > 0 AND offer < price) AS mean_gap,
  avg((price - offer) / price * 100) FILTER (price > 0 AND offer > 0 AND offer < price) AS mean_gap_percentage
FROM latest GROUP BY category_id, day
