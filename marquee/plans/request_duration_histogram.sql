-- Cumulative request-duration buckets, total count and sum, each request_id once.
WITH r AS (
  SELECT DISTINCT request_id, duration_s FROM api_requests
), bounds(le) AS (
  VALUES (CAST(0.005 AS DOUBLE)), (0.01), (0.025), (0.05), (0.075), (0.1), (0.25), (0.5), (0.75), (1.0), (2.5), (5.0),
         (7.5), (10.0), (CAST('inf' AS DOUBLE))
)
SELECT CAST(le AS DOUBLE) AS le,
       CAST((SELECT count(*) FROM r WHERE r.duration_s <= CAST(bounds.le AS DOUBLE)) AS BIGINT) AS cumulative,
       CAST((SELECT count(*) FROM r) AS BIGINT) AS total_count,
       CAST((SELECT coalesce(sum(duration_s), 0) FROM r) AS DOUBLE) AS total_sum
FROM bounds
ORDER BY le
