-- First and latest valid landed versions of each movie, and how they differ.
WITH valid AS (
  SELECT * FROM raw_movies WHERE title IS NOT NULL AND release_date <> ''
)
SELECT id AS movie_id,
       CAST(count(DISTINCT ingest_seq) AS BIGINT) AS versions,
       min(ingest_seq) AS first_seq,
       max(ingest_seq) AS last_seq,
       arg_max(popularity, ingest_seq) - arg_min(popularity, ingest_seq) AS popularity_change,
       arg_max(vote_average, ingest_seq) - arg_min(vote_average, ingest_seq) AS rating_change,
       arg_max(vote_count, ingest_seq) - arg_min(vote_count, ingest_seq) AS vote_count_change
FROM valid
GROUP BY id
