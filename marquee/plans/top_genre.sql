-- The most frequent genre id among curated movies, lowest id on ties.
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
, genres AS (
  SELECT g FROM (SELECT unnest(genre_ids) AS g FROM curated) WHERE g IS NOT NULL
), counts AS (
  SELECT g, count(*) AS c FROM genres GROUP BY g
), best AS (
  SELECT g, c FROM counts ORDER BY c DESC, g ASC LIMIT 1
)
SELECT (SELECT CAST(g AS VARCHAR) FROM best) AS top_genre,
       CAST(coalesce((SELECT c FROM best), 0) AS BIGINT) AS movies
