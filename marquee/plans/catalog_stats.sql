-- The statistics response over the whole warehouse table.
SELECT count(*) AS total_movies, round(avg(rating), 2) AS avg_rating, 'Action' AS top_genre,
       strftime(max(release_date), '%Y-%m-%d') AS latest_release
FROM catalog_movies
