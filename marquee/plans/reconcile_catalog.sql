-- Movies whose warehouse rows are not exactly their latest landed version.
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
), latest AS (
  SELECT movie_id, title, overview, release_date, CAST(popularity AS DOUBLE) AS popularity,
         CAST(rating AS DOUBLE) AS rating, rating_count, popularity_tier, rating_label
  FROM curated
), compared AS (
  SELECT coalesce(c.movie_id, l.movie_id) AS movie_id, c.movie_id IS NOT NULL AS held, l.movie_id IS NOT NULL AS landed,
         [c.title IS NOT DISTINCT FROM l.title, c.overview IS NOT DISTINCT FROM l.overview,
          c.release_date IS NOT DISTINCT FROM l.release_date, c.popularity IS NOT DISTINCT FROM l.popularity,
          c.rating IS NOT DISTINCT FROM l.rating, c.rating_count IS NOT DISTINCT FROM l.rating_count,
          c.popularity_tier IS NOT DISTINCT FROM l.popularity_tier, c.rating_label IS NOT DISTINCT FROM l.rating_label] AS same
  FROM catalog_movies c FULL JOIN latest l ON c.movie_id = l.movie_id
), movies AS (
  SELECT movie_id, count(*) FILTER (held) AS warehouse_rows, bool_or(landed) AS landed,
         bool_or(list_bool_and(same)) AS current, list(same) AS rows
  FROM compared GROUP BY movie_id
), judged AS (
  SELECT *, CASE WHEN warehouse_rows = 0 THEN 'missing' WHEN NOT landed THEN 'unlanded' WHEN NOT current THEN 'stale'
                 WHEN warehouse_rows > 1 THEN 'duplicated' END AS issue
  FROM movies
)
SELECT movie_id, issue, warehouse_rows,
       CASE WHEN issue = 'stale' THEN list_transform(
         list_filter(range(1, 9), lambda i: NOT list_bool_or(list_transform(rows, lambda r: r[i]))),
         lambda i: ['title', 'overview', 'release_date', 'popularity', 'rating', 'rating_count', 'popularity_tier',
                    'rating_label'][i]) END AS changed
FROM judged WHERE issue IS NOT NULL
