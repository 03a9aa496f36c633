-- Processed sidecars uploaded again after their last ledger mark.
WITH k AS (
  SELECT key, size, modified_at, string_split(key[5:len(key) - 4], '/') AS parts
  FROM raw_objects
  WHERE starts_with(key, 'raw/') AND ends_with(key, '.klv') AND len(key) >= 8
), clips AS (
  SELECT key, parts[1] AS session_id, parts[2] AS tier, parts[3] AS clip_stem, size, modified_at
  FROM k
  WHERE len(parts) = 3 AND parts[1] <> '' AND parts[2] <> '' AND parts[3] <> ''
), ledger AS (
  SELECT manifest, line_no, json_extract_string(line, '$.key') AS key,
         CAST(json_extract_string(line, '$.processed_at') AS TIMESTAMPTZ) AS processed_at
  FROM manifest_lines
  WHERE NOT regexp_matches(line, '^\s*$')
)
SELECT c.key, max(l.processed_at) AS last_processed_at, any_value(c.modified_at) AS modified_at
FROM clips c JOIN ledger l USING (key)
GROUP BY c.key
HAVING any_value(c.modified_at) > max(l.processed_at)
