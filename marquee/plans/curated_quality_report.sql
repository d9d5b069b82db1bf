-- The seven checks on the curated rows, with the overall passed flag.
WITH valid AS (
  SELECT CAST(id AS INTEGER) AS movie_id, title, overview, CAST(release_date AS DATE) AS release_date,
         CAST(popularity AS FLOAT) AS popularity, CAST(vote_average AS FLOAT) AS rating,
         CAST(vote_count AS INTEGER) AS rating_count, genre_ids, ingest_seq
  FROM raw_movies
  WHERE title IS NOT NULL AND release_date <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY ingest_seq DESC) AS rn FROM valid
), curated AS (
  SELECT movie_id, title, overview, release_date, popularity, rating, rating_count, genre_ids,
         CASE WHEN popularity >= 100 THEN 'High' WHEN popularity >= 50 THEN 'Medium' ELSE 'Low' END AS popularity_tier,
         CASE WHEN rating >= 8 THEN 'Excellent' WHEN rating >= 6 THEN 'Good' WHEN rating >= 4 THEN 'Average'
              ELSE 'Poor' END AS rating_label
  FROM ranked WHERE rn = 1
)
, per_key AS (
  SELECT movie_id, count(*) AS c FROM curated GROUP BY movie_id
), t AS (
  SELECT (SELECT count(*) FROM curated) AS n,
         CAST(coalesce(count_if(movie_id IS NULL), 0) AS BIGINT) AS null_movie_id,
         CAST(coalesce(count_if(title IS NULL), 0) AS BIGINT) AS null_title,
         CAST(coalesce(count_if(rating < 0 OR rating > 10), 0) AS BIGINT) AS rating_range,
         CAST(coalesce(count_if(popularity < 0), 0) AS BIGINT) AS popularity_non_negative,
         (SELECT CAST(coalesce(count_if(c > 1), 0) AS BIGINT) FROM per_key) AS unique_movie_id,
         CAST(coalesce(count_if(rating_count < 0), 0) AS BIGINT) AS rating_count_non_negative
  FROM curated
), checks AS (
  SELECT 1 AS ord, 'row_count' AS check_name, CAST(NULL AS VARCHAR) AS column_name,
         CAST(CASE WHEN n = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM t
  UNION ALL SELECT 2, 'null_movie_id', 'movie_id', null_movie_id FROM t
  UNION ALL SELECT 3, 'null_title', 'title', null_title FROM t
  UNION ALL SELECT 4, 'rating_range', 'rating', rating_range FROM t
  UNION ALL SELECT 5, 'popularity_non_negative', 'popularity', popularity_non_negative FROM t
  UNION ALL SELECT 6, 'unique_movie_id', 'movie_id', unique_movie_id FROM t
  UNION ALL SELECT 7, 'rating_count_non_negative', 'rating_count', rating_count_non_negative FROM t
), report AS (
  SELECT ord, 'transformed' AS stage, check_name, column_name, violations,
         CASE WHEN violations > 0 THEN 'fail' ELSE 'pass' END AS status
  FROM checks
)
SELECT stage, check_name, column_name, violations, status,
       (SELECT bool_and(status = 'pass') FROM report) AS passed
FROM report ORDER BY ord
