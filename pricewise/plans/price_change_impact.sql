-- Units and profit per day while the price before and the price after each change held.
WITH sales AS (SELECT DISTINCT * FROM product_sales),
span AS (SELECT CAST(min(sold_at) AS DATE) AS first_day, CAST(max(sold_at) AS DATE) AS last_day FROM sales),
parsed AS (
  SELECT *, list_transform([product_price, product_star_rating, sales_volume, product_num_offers, product_original_price, product_minimum_offer_price],
    lambda t: CASE WHEN regexp_full_match(t, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN CAST(regexp_replace(t, '\s', '', 'g') AS DOUBLE) END) AS v FROM listing_rows
  WHERE asin IS NOT NULL AND regexp_replace(asin, '^\s+|\s+$', '', 'g') <> ''
), daily AS (
  SELECT asin, CAST(captured_at AS DATE) AS day, v[1] AS price FROM parsed WHERE v[1] > 0
  QUALIFY row_number() OVER (PARTITION BY asin, CAST(captured_at AS DATE) ORDER BY captured_at DESC, source_file DESC, line_no DESC) = 1
), moved AS (
  SELECT *, lag(price) OVER (PARTITION BY asin ORDER BY day) AS old_price FROM daily
), held AS (
  SELECT *, lead(day) OVER (PARTITION BY asin ORDER BY day) AS next_day FROM moved WHERE old_price IS NULL OR old_price <> price
), cut AS (
  SELECT *, greatest(day, first_day) AS since, least(coalesce(next_day - 1, last_day), last_day) AS until FROM held, span
), rated AS (
  SELECT c.*, CASE WHEN until >= since THEN coalesce((
      SELECT sum(units) FROM sales s WHERE s.asin = c.asin AND CAST(s.sold_at AS DATE) BETWEEN since AND until), 0) / (date_diff('day', since, until) + 1) END AS rate
  FROM cut c
), changes AS (
  SELECT *, lag(rate) OVER (PARTITION BY asin ORDER BY day) AS old_rate FROM rated
), costs AS (
  SELECT c.asin, c.day, arg_max(CASE WHEN unit_cost > 0 THEN unit_cost ELSE -1 END, (valid_from, cost_id)) AS unit_cost
  FROM changes c JOIN product_costs p ON p.asin = c.asin AND p.valid_from <= c.day GROUP BY 1, 2
)
SELECT c.asin, c.day AS changed_on, old_price, price AS new_price, nullif(unit_cost, -1) AS unit_cost,
  CAST(old_rate AS DOUBLE) AS units_per_day_before, CAST(rate AS DOUBLE) AS units_per_day_after,
  old_rate * (old_price - nullif(unit_cost, -1)) AS profit_per_day_before, rate * (price - nullif(unit_cost, -1)) AS profit_per_day_after
FROM changes c LEFT JOIN costs k ON k.asin = c.asin AND k.day = c.day
WHERE old_price IS NOT NULL
