-- One row per line with the number of copies published.
SELECT source_file, line_no, asin, product_title, product_price, product_star_rating, sales_volume,
  product_num_offers, product_original_price, product_minimum_offer_price, category_id, captured_at,
  COUNT(*) AS copies
FROM listing_rows
GROUP BY ALL
