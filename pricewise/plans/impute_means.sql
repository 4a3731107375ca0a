-- Unknown (NULL or zero) numeric values of every distinct line filled with the column mean over all lines.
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
),
unknown AS (
  SELECT source_file, line_no,
    CASE WHEN product_price <> 0 THEN product_price END AS product_price,
    CASE WHEN product_star_rating <> 0 THEN product_star_rating END AS product_star_rating,
    CASE WHEN sales_volume <> 0 THEN sales_volume END AS sales_volume,
    CASE WHEN product_num_offers <> 0 THEN product_num_offers END AS product_num_offers,
    CASE WHEN product_original_price <> 0 THEN product_original_price END AS product_original_price,
    CASE WHEN product_minimum_offer_price <> 0 THEN product_minimum_offer_price END AS product_minimum_offer_price
  FROM typed
)
SELECT source_file, line_no,
  COALESCE(CAST(product_price AS DOUBLE), AVG(CAST(product_price AS DOUBLE)) OVER ()) AS product_price_imputed,
  COALESCE(CAST(product_star_rating AS DOUBLE), AVG(CAST(product_star_rating AS DOUBLE)) OVER ()) AS product_star_rating_imputed,
  COALESCE(CAST(sales_volume AS DOUBLE), AVG(CAST(sales_volume AS DOUBLE)) OVER ()) AS sales_volume_imputed,
  COALESCE(CAST(product_num_offers AS DOUBLE), AVG(CAST(product_num_offers AS DOUBLE)) OVER ()) AS product_num_offers_imputed,
  COALESCE(CAST(product_original_price AS DOUBLE), AVG(CAST(product_original_price AS DOUBLE)) OVER ()) AS product_original_price_imputed,
  COALESCE(CAST(product_minimum_offer_price AS DOUBLE), AVG(CAST(product_minimum_offer_price AS DOUBLE)) OVER ()) AS product_minimum_offer_price_imputed
FROM unknown
