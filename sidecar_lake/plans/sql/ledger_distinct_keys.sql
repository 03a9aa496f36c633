-- The set of processed clip keys.
WITH ledger AS (
  SELECT manifest, line_no, json_extract_string(line, '$.key') AS key,
         CAST(json_extract_string(line, '$.processed_at') AS TIMESTAMPTZ) AS processed_at
  FROM manifest_lines
  WHERE NOT regexp_matches(line, '^\s*$')
)
SELECT DISTINCT key FROM ledger
