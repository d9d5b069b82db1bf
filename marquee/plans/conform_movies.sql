-- Raw records kept, renamed and cast to the curated schema.
SELECT CAST(id AS INTEGER) AS movie_id, title, overview, release_date,
       CAST(popularity AS FLOAT) AS popularity, CAST(vote_average AS FLOAT) AS rating,
       CAST(vote_count AS INTEGER) AS rating_count, genre_ids, ingest_seq
FROM raw_movies
