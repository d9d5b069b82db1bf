-- The first page (10 rows) of warehouse movies by descending popularity.
SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, movie_id ASC NULLS LAST, title ASC NULLS LAST, overview ASC NULLS LAST, release_date ASC NULLS LAST, rating ASC NULLS LAST, rating_count ASC NULLS LAST, popularity_tier ASC NULLS LAST, rating_label ASC NULLS LAST) AS INTEGER) AS rank,
       movie_id, title, overview, strftime(release_date, '%Y-%m-%d') AS release_date, popularity, rating, rating_count,
       CAST(NULL AS VARCHAR) AS genre_ids, popularity_tier, rating_label
FROM catalog_movies
ORDER BY rank
LIMIT 10
