-- Every run of equal versions of a movie on the topic, with its period of validity.
WITH decoded AS (
  SELECT msg_partition, msg_offset, msg_ts, try(decode(value)) AS body FROM movie_messages
), texts AS MATERIALIZED (
  SELECT msg_partition, msg_offset, msg_ts, CASE WHEN json_valid(body) THEN body END AS body FROM decoded
), records AS (
  SELECT msg_partition, msg_offset, msg_ts, TRY_CAST(json_extract_string(body, '$.id') AS INTEGER) AS movie_id,
         json_extract_string(body, '$.title') AS title, json_extract_string(body, '$.overview') AS overview,
         TRY_CAST(json_extract_string(body, '$.release_date') AS DATE) AS release_date,
         CAST(CAST(json_extract(body, '$.popularity') AS DOUBLE) AS FLOAT) AS popularity,
         CAST(CAST(json_extract(body, '$.vote_average') AS DOUBLE) AS FLOAT) AS rating
  FROM texts WHERE json_type(body) = 'OBJECT'
), valued AS (
  SELECT *, {'title': title, 'overview': overview, 'release_date': release_date,
             'popularity_tier': CASE WHEN popularity >= 100 THEN 'High' WHEN popularity >= 50 THEN 'Medium' ELSE 'Low' END,
             'rating_label': CASE WHEN rating >= 8 THEN 'Excellent' WHEN rating >= 6 THEN 'Good' WHEN rating >= 4 THEN 'Average'
                                  ELSE 'Poor' END} AS v
  FROM records WHERE movie_id IS NOT NULL AND title IS NOT NULL AND release_date IS NOT NULL
), changes AS (
  SELECT *, CAST(row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w AS INTEGER) AS change
  FROM valued WINDOW w AS (PARTITION BY movie_id ORDER BY msg_ts, msg_partition, msg_offset)
), numbered AS (
  SELECT *, sum(change) OVER (PARTITION BY movie_id ORDER BY msg_ts, msg_partition, msg_offset) AS version FROM changes
), versions AS (
  SELECT movie_id, version, min(msg_ts) AS valid_from, any_value(v) AS v, count(*) AS records FROM numbered GROUP BY ALL
)
SELECT movie_id, CAST(version AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY movie_id ORDER BY version) AS valid_to,
       v.title AS title, v.overview AS overview, v.release_date AS release_date, v.popularity_tier AS popularity_tier,
       v.rating_label AS rating_label, records
FROM versions
