-- Profit per category and week, each sale charged with the latest unit cost that was valid when it was sold.
WITH sales AS (SELECT DISTINCT * FROM product_sales),
costed AS (
  SELECT s.sale_id, s.asin, s.sold_at, s.units, s.unit_price,
    arg_max(c.cost_id, (c.valid_from, c.cost_id)) AS cost_id
  FROM sales s LEFT JOIN product_costs c ON c.asin = s.asin AND c.valid_from <= s.sold_at
  GROUP BY ALL
), priced AS (
  SELECT s.*, CASE WHEN c.unit_cost > 0 THEN c.unit_cost END AS cost FROM costed s LEFT JOIN product_costs c ON c.cost_id = s.cost_id
), cur AS (
  SELECT * FROM listing_rows
  WHERE asin IS NOT NULL AND regexp_replace(asin, '^\s+|\s+$', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY captured_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT cur.category_id, CAST(date_trunc('week', sold_at) AS DATE) AS week_start, CAST(sum(units) AS BIGINT) AS units,
  coalesce(sum(units * unit_price), 0.0) AS revenue,
  coalesce(sum(units * unit_price) FILTER (WHERE cost IS NOT NULL), 0.0) AS costed_revenue,
  coalesce(sum(units * (unit_price - cost)), 0.0) AS profit,
  CASE WHEN coalesce(sum(units * unit_price) FILTER (WHERE cost IS NOT NULL), 0.0) >= 0.01
       THEN sum(units * (unit_price - cost)) / sum(units * unit_price) FILTER (WHERE cost IS NOT NULL) * 100 END AS margin_percentage
FROM priced LEFT JOIN cur ON cur.asin = priced.asin
GROUP BY 1, 2
