-- The six numeric fields of every distinct line typed; unreadable or fractional counts are NULL.
WITH lines AS (
  SELECT DISTINCT source_file, line_no, product_price, product_star_rating, sales_volume, product_num_offers, product_original_price, product_minimum_offer_price
  FROM listing_rows
),
parsed AS (
  SELECT source_file, line_no,
    CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS product_price,
    CASE WHEN regexp_full_match(regexp_replace(product_star_rating, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(product_star_rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS product_star_rating,
    CASE WHEN regexp_full_match(regexp_replace(sales_volume, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(sales_volume, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS sales_volume,
    CASE WHEN regexp_full_match(regexp_replace(product_num_offers, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(product_num_offers, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS product_num_offers,
    CASE WHEN regexp_full_match(regexp_replace(product_original_price, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(product_original_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS product_original_price,
    CASE WHEN regexp_full_match(regexp_replace(product_minimum_offer_price, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(product_minimum_offer_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS product_minimum_offer_price
  FROM lines
),
typed AS (
  SELECT source_file, line_no,
    product_price,
    product_star_rating,
    CASE WHEN sales_volume = floor(sales_volume) THEN TRY_CAST(sales_volume AS BIGINT) END AS sales_volume,
    CASE WHEN product_num_offers = floor(product_num_offers) THEN TRY_CAST(product_num_offers AS INTEGER) END AS product_num_offers,
    product_original_price,
    product_minimum_offer_price
  FROM parsed
)
SELECT source_file, line_no, product_price, product_star_rating, sales_volume, product_num_offers, product_original_price, product_minimum_offer_price
FROM typed
