-- One raw movie record per result element of every successful page.
WITH pages AS (
  SELECT fetch_id, run_id, page, fetched_at, body
  FROM feed_pages
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.results')) = 'ARRAY'
), elements AS (
  SELECT fetch_id, run_id, page, fetched_at,
         unnest(range(CAST(json_array_length(json_extract(body, '$.results')) AS BIGINT))) AS position,
         json_extract(body, '$.results') AS results
  FROM pages
), items AS (
  SELECT fetch_id, run_id, page, fetched_at, position,
         json_extract(results, '$[' || position || ']') AS el
  FROM elements
)
SELECT fetch_id, run_id, page, CAST(position AS INTEGER) AS position, fetched_at,
       CAST(json_extract(el, '$.id') AS BIGINT) AS id,
       json_extract_string(el, '$.title') AS title,
       json_extract_string(el, '$.overview') AS overview,
       json_extract_string(el, '$.release_date') AS release_date,
       CAST(json_extract(el, '$.popularity') AS DOUBLE) AS popularity,
       CAST(json_extract(el, '$.vote_average') AS DOUBLE) AS vote_average,
       CAST(json_extract(el, '$.vote_count') AS BIGINT) AS vote_count,
       CAST(json_extract(el, '$.genre_ids') AS BIGINT[]) AS genre_ids
FROM items
