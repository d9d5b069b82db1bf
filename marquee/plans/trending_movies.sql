WITH lookups AS (
    SELECT DISTINCT request_id, ts, TRY_CAST(substr(endpoint, 9) AS INTEGER) AS movie_id
    FROM api_requests
    WHERE method = 'GET' AND regexp_full_match(endpoint, '/movies/[0-9]+')
), weekly AS (
    SELECT date_trunc('week', ts)::DATE AS week, movie_id, count(*) AS lookups
    FROM lookups
    WHERE movie_id IN (SELECT movie_id FROM catalog_movies)
    GROUP BY ALL
), rises AS (
    SELECT this.week, this.movie_id, this.lookups, this.lookups - coalesce(earlier.lookups, 0) AS rise
    FROM weekly AS this
    LEFT JOIN weekly AS earlier ON earlier.movie_id = this.movie_id AND earlier.week = this.week - 7
)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY rise DESC, lookups DESC, movie_id)::INTEGER AS rank,
       movie_id, lookups, rise
FROM rises
WHERE rise > 0
QUALIFY rank <= 10
