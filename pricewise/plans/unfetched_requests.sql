-- Requests with no successful reply: attempts and the last outcome.
WITH replies AS (
  SELECT DISTINCT response_id, request_id, status_code, fetched_at FROM catalog_responses WHERE request_id IS NOT NULL
), per_request AS (
  SELECT request_id, COUNT(*) AS attempts, MAX(CASE WHEN status_code = 200 THEN 1 ELSE 0 END) AS ok,
    arg_max(status_code, (fetched_at, response_id)) AS last_status, MAX(fetched_at) AS last_fetched_at
  FROM replies GROUP BY request_id
)
SELECT r.request_id, r.category_id, r.page, r.country, COALESCE(p.attempts, 0) AS attempts,
  p.last_status, p.last_fetched_at
FROM catalog_requests r LEFT JOIN per_request p ON r.request_id = p.request_id
WHERE COALESCE(p.ok, 0) = 0
