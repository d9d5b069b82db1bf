-- Distinct scheduled runs, and logged quality results per status.
WITH entries AS (
  SELECT unnest(checks) AS c FROM task_runs WHERE checks IS NOT NULL
), statuses(status) AS (
  VALUES ('pass'), ('fail'), ('skipped')
)
SELECT 'pipeline_runs' AS counter, CAST(NULL AS VARCHAR) AS status,
       CAST(count(DISTINCT run_id) AS BIGINT) AS value
FROM task_runs
UNION ALL
SELECT 'data_quality_checks', s.status,
       CAST((SELECT count(*) FROM entries WHERE entries.c.status = s.status) AS BIGINT)
FROM statuses s
