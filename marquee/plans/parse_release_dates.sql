-- Valid records with the release date text converted to a date.
SELECT CAST(id AS INTEGER) AS movie_id, title, overview, CAST(release_date AS DATE) AS release_date,
       CAST(popularity AS FLOAT) AS popularity, CAST(vote_average AS FLOAT) AS rating,
       CAST(vote_count AS INTEGER) AS rating_count, genre_ids, ingest_seq
FROM raw_movies
WHERE title IS NOT NULL AND release_date <> ''
