-- Every distinct line with unknown numbers (unreadable or zero) filled with column means, and features from the filled values.
WITH lines AS (SELECT DISTINCT source_file, line_no, asin, product_title, product_price, product_star_rating, sales_volume, product_num_offers, product_original_price, product_minimum_offer_price FROM listing_rows),
parsed AS (
  SELECT *, list_transform([product_price, product_star_rating, sales_volume, product_num_offers, product_original_price, product_minimum_offer_price],
    lambda t: CASE WHEN regexp_full_match(t, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(regexp_replace(t, '\s', '', 'g') AS DOUBLE) END) AS v FROM lines
), typed AS (
  SELECT * EXCLUDE (v, product_price, product_star_rating, sales_volume, product_num_offers, product_original_price, product_minimum_offer_price), v[1] AS price, v[2] AS rating, CASE WHEN v[3] % 1 = 0 THEN v[3] END AS sales,
    CASE WHEN v[4] % 1 = 0 THEN v[4] END AS offers, v[5] AS list, v[6] AS min_offer
  FROM parsed
), filled AS (
  SELECT source_file, line_no, asin, product_title, coalesce(rating, 0) > 0 AS reviewed,
    coalesce(nullif(price, 0), avg(nullif(price, 0)) OVER ()) AS price,
    coalesce(nullif(rating, 0), avg(nullif(rating, 0)) OVER ()) AS rating,
    coalesce(nullif(sales, 0), avg(nullif(sales, 0)) OVER ()) AS sales,
    coalesce(nullif(offers, 0), avg(nullif(offers, 0)) OVER ()) AS offers,
    coalesce(nullif(list, 0), avg(nullif(list, 0)) OVER ()) AS list,
    coalesce(nullif(min_offer, 0), avg(nullif(min_offer, 0)) OVER ()) AS min_offer
  FROM typed
)
SELECT source_file, line_no, asin,
  replace(replace(replace(replace(replace(replace(product_title, '&#x27;', ''''), '&#39;', ''''), '&quot;', '"'),
          '&lt;', '<'), '&gt;', '>'), '&amp;', '&') AS product_title,
  price AS product_price, rating AS product_star_rating, sales AS sales_volume, offers AS product_num_offers,
  list AS product_original_price, min_offer AS product_minimum_offer_price,
  coalesce((list - price) / list * 100, 0.0) AS discount_percentage,
  offers / (min_offer + 1) AS offer_intensity,
  CAST(reviewed AS INTEGER) AS has_reviews,
  rating * sales AS weighted_rating,
  price / (min_offer + 1) AS price_competitiveness
FROM filled
