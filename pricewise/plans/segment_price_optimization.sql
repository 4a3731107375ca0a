-- Best of 30 candidate prices per current listing, with sales following the price elasticity of its category.
WITH lines AS (
  SELECT DISTINCT source_file, line_no, asin, category_id, product_price, product_star_rating, sales_volume, product_num_offers, product_original_price, product_minimum_offer_price FROM listing_rows
  WHERE asin IS NOT NULL AND regexp_replace(asin, '^\s+|\s+$', '', 'g') <> ''
), parsed_lines AS (
  SELECT *, list_transform([product_price, product_star_rating, sales_volume, product_num_offers, product_original_price, product_minimum_offer_price],
    lambda t: CASE WHEN regexp_full_match(t, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(regexp_replace(t, '\s', '', 'g') AS DOUBLE) END) AS v FROM lines
), logs AS (
  SELECT category_id, asin, ln(v[1]) AS x, ln(v[3]) AS y FROM parsed_lines WHERE v[1] > 0 AND v[3] > 0 AND v[3] % 1 = 0
), deviations AS (
  SELECT category_id, x - avg(x) OVER product AS dx, y - avg(y) OVER product AS dy,
    min(x) OVER product < max(x) OVER product AS moved
  FROM logs WINDOW product AS (PARTITION BY category_id, asin)
), slopes AS (
  SELECT category_id, sum(dx * dy) / sum(dx * dx) AS e FROM deviations WHERE moved GROUP BY category_id
), cur AS (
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
), judged AS (
  SELECT b.* EXCLUDE (status), sign(e) * floor(abs(e) * 10000 + 0.5) / 10000 AS e,
    CASE WHEN status = 'ok' AND (e IS NULL OR coalesce(sales, 0) <= 0) THEN 'no_demand' ELSE status END AS status
  FROM bounded b LEFT JOIN slopes USING (category_id)
), grid AS (
  SELECT *, CASE WHEN k = 29 THEN hi ELSE lo + k * ((hi - lo) / 29.0) END AS p
  FROM judged, range(0, 30) steps(k) WHERE status = 'ok'
), scored AS (
  SELECT asin, k, p, sales * pow(p / price, e) AS d, (p - 0.6 * list) * (sales * pow(p / price, e)) AS profit FROM grid
), best AS (
  SELECT asin, arg_max(p, (profit, -k)) AS p, arg_max(d, (profit, -k)) AS d, max(profit) AS profit FROM scored GROUP BY asin
)
SELECT j.asin, status, category_id, e AS elasticity, price AS current_price, b.p AS optimal_price,
  (b.p - price) / price * 100 AS price_change_percentage,
  CASE WHEN status = 'ok' THEN (price - 0.6 * list) * sales END AS current_profit_estimate,
  b.profit AS optimal_profit_estimate,
  CASE WHEN status = 'ok' AND price > 0.6 * list THEN (b.profit - (price - 0.6 * list) * sales) / ((price - 0.6 * list) * sales) * 100
       WHEN status = 'ok' THEN 0.0 END AS profit_improvement_percentage,
  b.d AS projected_sales
FROM judged j LEFT JOIN best b ON j.asin = b.asin
