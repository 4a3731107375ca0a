-- Successful replies, each once.
SELECT DISTINCT response_id, request_id, category_id, page, fetched_at, body
FROM catalog_responses WHERE status_code = 200
