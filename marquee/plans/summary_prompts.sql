-- One movie-summary prompt per distinct warehouse row, in the library's template.
WITH d AS (SELECT DISTINCT * FROM catalog_movies)
SELECT movie_id,
       'Someone is choosing a film for tonight. In at most three sentences, tell them what "' || coalesce(title, 'unknown')
       || '" is like. It opened on ' || coalesce(strftime(release_date, '%Y-%m-%d'), 'unknown')
       || '. Audiences call it ' || coalesce(rating_label, 'unknown')
       || ' with a score of ' || coalesce(CAST(CAST(rating AS FLOAT) AS VARCHAR), 'unknown')
       || ', and interest in it is ' || coalesce(popularity_tier, 'unknown')
       || ' at an index of ' || coalesce(CAST(CAST(popularity AS FLOAT) AS VARCHAR), 'unknown')
       || '. This is the plot to draw on:' || chr(10) || coalesce(nullif(overview, ''), 'No overview available')
       || chr(10) || 'Leave out the ending.' AS prompt
FROM d
