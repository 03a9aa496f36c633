-- Processing times and failures of every key in the ledger or the quarantine log.
WITH marks AS (
  SELECT json_extract_string(line, '$.key') AS key,
         min(CAST(json_extract_string(line, '$.processed_at') AS TIMESTAMPTZ)) AS first_processed_at,
         max(CAST(json_extract_string(line, '$.processed_at') AS TIMESTAMPTZ)) AS last_processed_at
  FROM manifest_lines
  WHERE NOT regexp_matches(line, '^\s*$')
  GROUP BY 1
),
failed AS (
  SELECT key, count(DISTINCT run_id) AS failures, max(failed_at) AS last_failed_at
  FROM quarantine_log
  GROUP BY key
),
latest AS (
  SELECT key, error
  FROM quarantine_log
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY failed_at DESC, run_id DESC, error) = 1
)
SELECT key, m.key IS NOT NULL AS processed, first_processed_at, last_processed_at,
       coalesce(failures, 0) AS failures, last_failed_at, error AS last_error
FROM marks m
FULL JOIN failed f USING (key)
LEFT JOIN latest l USING (key)
