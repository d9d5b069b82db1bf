-- The seven checks on raw column names: only row count, null title and popularity run.
WITH t AS (
  SELECT count(*) AS n,
         CAST(coalesce(count_if(title IS NULL), 0) AS BIGINT) AS null_title,
         CAST(coalesce(count_if(popularity < 0), 0) AS BIGINT) AS negative_popularity
  FROM raw_movies
), checks AS (
  SELECT 1 AS ord, 'row_count' AS check_name, CAST(NULL AS VARCHAR) AS column_name,
         CAST(CASE WHEN n = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM t
  UNION ALL SELECT 2, 'null_movie_id', 'movie_id', CAST(NULL AS BIGINT) FROM t
  UNION ALL SELECT 3, 'null_title', 'title', null_title FROM t
  UNION ALL SELECT 4, 'rating_range', 'rating', CAST(NULL AS BIGINT) FROM t
  UNION ALL SELECT 5, 'popularity_non_negative', 'popularity', negative_popularity FROM t
  UNION ALL SELECT 6, 'unique_movie_id', 'movie_id', CAST(NULL AS BIGINT) FROM t
  UNION ALL SELECT 7, 'rating_count_non_negative', 'rating_count', CAST(NULL AS BIGINT) FROM t
)
SELECT 'raw' AS stage, check_name, column_name, violations,
       CASE WHEN violations IS NULL THEN 'skipped' WHEN violations > 0 THEN 'fail' ELSE 'pass' END AS status
FROM checks ORDER BY ord
