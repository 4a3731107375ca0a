-- The first twenty current listings in key order, fields as stored.
SELECT asin, product_title, product_price, product_star_rating, sales_volume, product_num_offers,
  product_original_price, product_minimum_offer_price
FROM listing_rows
WHERE asin IS NOT NULL AND regexp_replace(asin, '^\s+|\s+$', '', 'g') <> ''
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY captured_at DESC, source_file DESC, line_no DESC) = 1
ORDER BY asin LIMIT 20
