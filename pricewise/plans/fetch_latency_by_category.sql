-- Seconds from request to first successful reply, per request category.
WITH replies AS (
  SELECT DISTINCT response_id, request_id, status_code, fetched_at FROM catalog_responses
  WHERE request_id IS NOT NULL AND status_code = 200
), first_ok AS (SELECT request_id, MIN(fetched_at) AS first_at FROM replies GROUP BY request_id),
lat AS (
  SELECT r.category_id, (epoch_us(f.first_at) - epoch_us(r.requested_at)) / 1e6 AS s
  FROM catalog_requests r JOIN first_ok f ON r.request_id = f.request_id
)
SELECT category_id, COUNT(*) AS requests, quantile_cont(s, 0.5) AS median_s, quantile_cont(s, 0.95) AS p95_s,
  MAX(s) AS max_s
FROM lat GROUP BY category_id
