-- One five-line document with metadata per distinct warehouse row.
WITH d AS (SELECT DISTINCT * FROM catalog_movies)
SELECT movie_id,
       'Title: ' || coalesce(title, 'unknown') || chr(10)
       || 'Overview: ' || coalesce(nullif(overview, ''), 'No overview available') || chr(10)
       || 'Release Date: ' || coalesce(strftime(release_date, '%Y-%m-%d'), 'unknown') || chr(10)
       || 'Rating: ' || coalesce(CAST(CAST(rating AS FLOAT) AS VARCHAR), 'unknown')
       || '/10 (' || coalesce(rating_label, 'unknown') || ')' || chr(10)
       || 'Popularity: ' || coalesce(CAST(CAST(popularity AS FLOAT) AS VARCHAR), 'unknown')
       || ' (' || coalesce(popularity_tier, 'unknown') || ')' AS content,
       {'movie_id': movie_id, 'title': title, 'release_date': strftime(release_date, '%Y-%m-%d'),
        'rating': rating, 'popularity': popularity, 'rating_label': rating_label,
        'popularity_tier': popularity_tier} AS metadata
FROM d
