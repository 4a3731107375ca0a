-- Failed replies per status code.
WITH failed AS (
  SELECT DISTINCT response_id, request_id, category_id, status_code, fetched_at
  FROM catalog_responses WHERE status_code <> 200
)
SELECT status_code, COUNT(*) AS replies, COUNT(DISTINCT request_id) AS requests,
  COUNT(DISTINCT category_id) AS categories, MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at
FROM failed GROUP BY status_code
