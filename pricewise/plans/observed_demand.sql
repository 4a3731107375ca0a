-- Units sold per product and week, with the latest listing captured before the week began.
WITH sales AS (SELECT DISTINCT * FROM product_sales),
span AS (SELECT CAST(min(sold_at) AS DATE) AS first_day, CAST(max(sold_at) AS DATE) AS last_day FROM sales),
weeks AS (
  SELECT CAST(week AS DATE) AS week_start
  FROM span, unnest(generate_series(CAST(date_trunc('week', first_day) AS TIMESTAMP), CAST(date_trunc('week', last_day) AS TIMESTAMP), INTERVAL 7 DAYS)) w(week)
), sold AS (
  SELECT asin, CAST(date_trunc('week', sold_at) AS DATE) AS week_start, CAST(sum(units) AS BIGINT) AS units FROM sales WHERE asin IS NOT NULL AND regexp_replace(asin, '^\s+|\s+$', '', 'g') <> '' GROUP BY 1, 2
), known AS (
  SELECT week_start, listing_rows.* FROM weeks JOIN listing_rows ON captured_at < week_start
  WHERE asin IS NOT NULL AND regexp_replace(asin, '^\s+|\s+$', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY week_start, asin ORDER BY captured_at DESC, source_file DESC, line_no DESC) = 1
), parsed AS (
  SELECT *, list_transform([product_price, product_star_rating, sales_volume, product_num_offers, product_original_price, product_minimum_offer_price],
    lambda t: CASE WHEN regexp_full_match(t, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(regexp_replace(t, '\s', '', 'g') AS DOUBLE) END) AS v FROM known
)
SELECT coalesce(s.asin, p.asin) AS asin, coalesce(s.week_start, p.week_start) AS week_start, coalesce(s.units, 0) AS units,
  CAST(date_diff('day', greatest(coalesce(s.week_start, p.week_start), first_day), least(coalesce(s.week_start, p.week_start) + 6, last_day)) + 1 AS INTEGER) AS days,
  category_id, v[1] AS product_price, v[5] AS product_original_price, v[6] AS product_minimum_offer_price, v[2] AS product_star_rating,
  CAST(CASE WHEN v[3] % 1 = 0 THEN v[3] END AS BIGINT) AS sales_volume, CAST(CASE WHEN v[4] % 1 = 0 THEN v[4] END AS INTEGER) AS product_num_offers
FROM parsed p FULL JOIN sold s ON s.asin = p.asin AND s.week_start = p.week_start, span
