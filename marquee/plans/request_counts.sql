-- Requests per literal path and method, each request_id once.
SELECT endpoint, method, CAST(count(DISTINCT request_id) AS BIGINT) AS requests
FROM api_requests
GROUP BY endpoint, method
