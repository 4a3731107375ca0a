-- Best of 30 candidate prices per eligible current listing under the rounded linear discount demand.
WITH cur AS (
  SELECT * FROM listing_rows
  WHERE asin IS NOT NULL AND regexp_replace(asin, '^\s+|\s+$', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY captured_at DESC, source_file DESC, line_no DESC) = 1
), typed AS (
  SELECT asin,
    CASE WHEN regexp_full_match(regexp_replace(product_price, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(regexp_replace(product_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(regexp_replace(product_original_price, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN CAST(regexp_replace(product_original_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS list,
    CASE WHEN regexp_full_match(regexp_replace(sales_volume, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
          AND CAST(regexp_replace(sales_volume, '^\s+|\s+$', '', 'g') AS DOUBLE) % 1 = 0
         THEN CAST(CAST(regexp_replace(sales_volume, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) END AS sales
  FROM cur
), bounded AS (
  SELECT *, greatest(0.6 * price, 0.4 * list) AS lo, least(1.3 * price, 1.2 * list) AS hi,
    CASE WHEN price IS NULL OR price = 0 THEN 'no_price'
         WHEN list IS NULL OR list = 0 THEN 'no_list_price'
         WHEN greatest(0.6 * price, 0.4 * list) > least(1.3 * price, 1.2 * list) THEN 'empty_range' ELSE 'ok' END AS status
  FROM typed
), fit AS (
  SELECT sign(regr_intercept(sales, (list - price) / list * 100)) * floor(abs(regr_intercept(sales, (list - price) / list * 100)) * 10000 + 0.5) / 10000 AS a,
         sign(regr_slope(sales, (list - price) / list * 100)) * floor(abs(regr_slope(sales, (list - price) / list * 100)) * 10000 + 0.5) / 10000 AS b
  FROM bounded WHERE status = 'ok' AND sales IS NOT NULL
), grid AS (
  SELECT o.asin, o.price, o.list, k,
    CASE WHEN k = 29 THEN hi ELSE lo + k * ((hi - lo) / 29.0) END AS p
  FROM bounded o, range(0, 30) t(k) WHERE status = 'ok'
), scored AS (
  SELECT g.*, greatest(0.0, f.a + f.b * ((g.list - g.p) / g.list * 100)) AS d,
    (g.p - 0.6 * g.list) * greatest(0.0, f.a + f.b * ((g.list - g.p) / g.list * 100)) AS profit
  FROM grid g, fit f
), best AS (
  SELECT asin, arg_max(p, (profit, -k)) AS p, arg_max(d, (profit, -k)) AS d, MAX(profit) AS profit FROM scored GROUP BY asin
), cur_profit AS (
  SELECT o.asin, (o.price - 0.6 * o.list) * greatest(0.0, f.a + f.b * ((o.list - o.price) / o.list * 100)) AS cp
  FROM bounded o, fit f WHERE status = 'ok'
)
SELECT o.asin, o.status,
  CASE WHEN o.status = 'ok' THEN o.price END AS current_price,
  b.p AS optimal_price,
  (b.p - o.price) / o.price * 100 AS price_change_percentage,
  c.cp AS current_profit_estimate,
  b.profit AS optimal_profit_estimate,
  CASE WHEN c.cp > 0 THEN (b.profit - c.cp) / c.cp * 100 WHEN o.status = 'ok' THEN 0.0 END AS profit_improvement_percentage,
  b.d AS projected_sales
FROM bounded o LEFT JOIN best b ON o.asin = b.asin LEFT JOIN cur_profit c ON o.asin = c.asin
