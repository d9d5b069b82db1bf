-- For every movie looked up, up to five others that share most of its clients.
WITH views AS (
  SELECT DISTINCT client_ip AS client, CAST(substr(endpoint, 9) AS HUGEINT) AS movie_id
  FROM api_requests
  WHERE method = 'GET' AND regexp_full_match(endpoint, '/movies/[0-9]{1,18}') AND client_ip IS NOT NULL
    AND CAST(substr(endpoint, 9) AS HUGEINT) IN (SELECT movie_id FROM catalog_movies)
), clients AS (
  SELECT movie_id, count(*) AS clients FROM views GROUP BY movie_id
), pairs AS (
  SELECT a.movie_id, b.movie_id AS other_id, count(*) AS shared
  FROM views a JOIN views b ON a.client = b.client AND a.movie_id <> b.movie_id
  GROUP BY ALL HAVING count(*) >= 2
), scored AS (
  SELECT p.*, round(shared / sqrt(CAST(a.clients AS DOUBLE) * b.clients), 6) AS score
  FROM pairs p JOIN clients a ON a.movie_id = p.movie_id JOIN clients b ON b.movie_id = p.other_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, shared DESC, other_id) AS rank FROM scored
)
SELECT CAST(movie_id AS INTEGER) AS movie_id, CAST(rank AS INTEGER) AS rank, CAST(other_id AS INTEGER) AS other_id, shared, score
FROM ranked WHERE rank <= 5
