-- Every distinct line with typed numbers, its title decoded once, and the pricing features.
WITH lines AS (SELECT DISTINCT source_file, line_no, asin, product_title, product_price, product_star_rating, sales_volume, product_num_offers, product_original_price, product_minimum_offer_price FROM listing_rows),
parsed AS (
  SELECT *, list_transform([product_price, product_star_rating, sales_volume, product_num_offers, product_original_price, product_minimum_offer_price],
    lambda t: CASE WHEN regexp_full_match(t, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(regexp_replace(t, '\s', '', 'g') AS DOUBLE) END) AS v FROM lines
), typed AS (
  SELECT * EXCLUDE (v, product_price, product_star_rating, sales_volume, product_num_offers, product_original_price, product_minimum_offer_price), v[1] AS price, v[2] AS rating, CASE WHEN v[3] % 1 = 0 THEN v[3] END AS sales,
    CASE WHEN v[4] % 1 = 0 THEN v[4] END AS offers, v[5] AS list, v[6] AS min_offer
  FROM parsed
)
SELECT source_file, line_no, asin,
  replace(replace(replace(replace(replace(replace(product_title, '&#x27;', ''''), '&#39;', ''''), '&quot;', '"'),
          '&lt;', '<'), '&gt;', '>'), '&amp;', '&') AS product_title,
  price AS product_price, rating AS product_star_rating, CAST(sales AS BIGINT) AS sales_volume, CAST(offers AS INTEGER) AS product_num_offers,
  list AS product_original_price, min_offer AS product_minimum_offer_price,
  CASE WHEN list <> 0 AND price IS NOT NULL THEN (list - price) / list * 100 ELSE 0.0 END AS discount_percentage,
  offers / (min_offer + 1) AS offer_intensity,
  CASE WHEN rating > 0 THEN 1 ELSE 0 END AS has_reviews,
  rating * sales AS weighted_rating,
  price / (min_offer + 1) AS price_competitiveness
FROM typed
