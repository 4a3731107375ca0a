-- Least-squares line of sales on discount per category, over eligible current listings with known sales.
WITH cur AS (
  SELECT * FROM listing_rows
  WHERE asin IS NOT NULL AND regexp_replace(asin, '^\s+|\s+$', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY captured_at DESC, source_file DESC, line_no DESC) = 1
), parsed AS (
  SELECT *, list_transform([product_price, product_star_rating, sales_volume, product_num_offers, product_original_price, product_minimum_offer_price],
    lambda t: CASE WHEN regexp_full_match(t, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(regexp_replace(t, '\s', '', 'g') AS DOUBLE) END) AS v FROM cur
), typed AS (
  SELECT * EXCLUDE (v, product_price, product_star_rating, sales_volume, product_num_offers, product_original_price, product_minimum_offer_price), v[1] AS price, v[2] AS rating, CASE WHEN v[3] % 1 = 0 THEN v[3] END AS sales,
    CASE WHEN v[4] % 1 = 0 THEN v[4] END AS offers, v[5] AS list, v[6] AS min_offer
  FROM parsed
), bounded AS (
  SELECT *, greatest(0.6 * price, 0.4 * list) AS lo, least(1.3 * price, 1.2 * list) AS hi,
    CASE WHEN price IS NULL OR price = 0 THEN 'no_price'
         WHEN list IS NULL OR list = 0 THEN 'no_list_price'
         WHEN greatest(0.6 * price, 0.4 * list) > least(1.3 * price, 1.2 * list) THEN 'empty_range' ELSE 'ok' END AS status
  FROM typed
)
SELECT category_id, count(*) AS n,
  coalesce(regr_intercept(sales, (list - price) / list * 100), avg(sales)) AS intercept, regr_slope(sales, (list - price) / list * 100) AS slope
FROM bounded WHERE status = 'ok' AND sales IS NOT NULL
GROUP BY category_id HAVING count(*) >= 2
