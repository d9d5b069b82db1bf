-- Every fetched page that yields no record, with the reason.
SELECT fetch_id, run_id, page, status,
       CASE WHEN status <> 200 THEN 'status'
            WHEN NOT (json_valid(body) AND json_type(body) = 'OBJECT') THEN 'unparsable'
            ELSE 'no_results' END AS reason
FROM feed_pages
WHERE status <> 200
   OR NOT (json_valid(body) AND json_type(body) = 'OBJECT')
   OR coalesce(json_type(json_extract(body, '$.results')) <> 'ARRAY', true)
   OR coalesce(json_array_length(json_extract(body, '$.results')), 0) = 0
