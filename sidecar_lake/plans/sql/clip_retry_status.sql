-- Failed attempts, last error and present state of every rejected sidecar.
WITH failures AS (
  SELECT key, count(DISTINCT run_id) AS attempts, min(failed_at) AS first_failed_at, max(failed_at) AS last_failed_at
  FROM quarantine_log
  GROUP BY key
),
latest AS (
  SELECT key, error
  FROM quarantine_log
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY failed_at DESC, run_id DESC, error) = 1
),
marked AS (
  SELECT json_extract_string(line, '$.key') AS key,
         max(CAST(json_extract_string(line, '$.processed_at') AS TIMESTAMPTZ)) AS marked_at
  FROM manifest_lines
  WHERE NOT regexp_matches(line, '^\s*$')
  GROUP BY 1
)
SELECT f.key, attempts, first_failed_at, last_failed_at, l.error AS last_error,
       CASE WHEN marked_at > last_failed_at THEN 'resolved'
            WHEN NOT EXISTS (FROM raw_objects r WHERE r.key = f.key) THEN 'gone'
            WHEN EXISTS (FROM raw_objects r WHERE r.key = f.key AND r.modified_at > f.last_failed_at) THEN 'reuploaded'
            ELSE 'failing' END AS state
FROM failures f
JOIN latest l ON l.key = f.key
LEFT JOIN marked m ON m.key = f.key
