-- Every conformed record with its popularity tier and rating label.
WITH c AS (
  SELECT CAST(id AS INTEGER) AS movie_id, ingest_seq,
         CAST(popularity AS FLOAT) AS popularity, CAST(vote_average AS FLOAT) AS rating
  FROM raw_movies
)
SELECT movie_id, ingest_seq, popularity, rating,
       CASE WHEN popularity >= 100 THEN 'High' WHEN popularity >= 50 THEN 'Medium' ELSE 'Low' END AS popularity_tier,
       CASE WHEN rating >= 8 THEN 'Excellent' WHEN rating >= 6 THEN 'Good' WHEN rating >= 4 THEN 'Average'
            ELSE 'Poor' END AS rating_label
FROM c
