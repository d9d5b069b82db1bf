-- The three catalogue gauges over the whole warehouse table.
SELECT count(*) AS total_movies, avg(rating) AS avg_rating,
       CAST(coalesce(count_if(rating >= 8), 0) AS BIGINT) AS high_rated_movies
FROM catalog_movies
