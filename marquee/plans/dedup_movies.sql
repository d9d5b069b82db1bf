-- The latest valid version (greatest ingest_seq) of each movie.
WITH valid AS (
  SELECT CAST(id AS INTEGER) AS movie_id, title, overview, CAST(release_date AS DATE) AS release_date,
         CAST(popularity AS FLOAT) AS popularity, CAST(vote_average AS FLOAT) AS rating,
         CAST(vote_count AS INTEGER) AS rating_count, genre_ids, ingest_seq
  FROM raw_movies
  WHERE title IS NOT NULL AND release_date <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY ingest_seq DESC) AS rn FROM valid
)
SELECT movie_id, title, overview, release_date, popularity, rating, rating_count, genre_ids, ingest_seq
FROM ranked WHERE rn = 1
