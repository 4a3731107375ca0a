-- Runs of equal captures per product, in order of capture time.
WITH captures AS (
  SELECT * FROM listing_rows
  WHERE asin IS NOT NULL AND regexp_replace(asin, '^\s+|\s+$', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY asin, captured_at ORDER BY source_file DESC, line_no DESC) = 1
), parsed AS (
  SELECT *, list_transform([product_price, product_star_rating, sales_volume, product_num_offers, product_original_price, product_minimum_offer_price],
    lambda t: CASE WHEN regexp_full_match(t, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(regexp_replace(t, '\s', '', 'g') AS DOUBLE) END) AS v FROM captures
), typed AS (
  SELECT * EXCLUDE (v, product_price, product_star_rating, sales_volume, product_num_offers, product_original_price, product_minimum_offer_price), v[1] AS price, v[2] AS rating, CASE WHEN v[3] % 1 = 0 THEN v[3] END AS sales,
    CASE WHEN v[4] % 1 = 0 THEN v[4] END AS offers, v[5] AS list, v[6] AS min_offer
  FROM parsed
), flagged AS (
  SELECT *, row_number() OVER product = 1
    OR product_title IS DISTINCT FROM lag(product_title) OVER product OR category_id IS DISTINCT FROM lag(category_id) OVER product
    OR price IS DISTINCT FROM lag(price) OVER product OR rating IS DISTINCT FROM lag(rating) OVER product
    OR sales IS DISTINCT FROM lag(sales) OVER product OR offers IS DISTINCT FROM lag(offers) OVER product
    OR list IS DISTINCT FROM lag(list) OVER product OR min_offer IS DISTINCT FROM lag(min_offer) OVER product AS opens
  FROM typed WINDOW product AS (PARTITION BY asin ORDER BY captured_at)
), counted AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY asin ORDER BY captured_at) AS version FROM flagged
), grouped AS (
  SELECT asin, version, min(captured_at) AS valid_from, count(*) AS captures FROM counted GROUP BY asin, version
)
SELECT g.asin, valid_from, lead(valid_from) OVER (PARTITION BY g.asin ORDER BY valid_from) AS valid_to, captures, product_title, category_id,
  price AS product_price, rating AS product_star_rating, CAST(sales AS BIGINT) AS sales_volume, CAST(offers AS INTEGER) AS product_num_offers,
  list AS product_original_price, min_offer AS product_minimum_offer_price
FROM grouped g JOIN counted c ON c.asin = g.asin AND c.captured_at = valid_from
