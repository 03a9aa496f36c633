-- Bytes of every pending clip sidecar (listed, not in the ledger): empty for zero-byte
-- sidecars, null where a larger one has no content.
WITH k AS (
  SELECT key, size, content, string_split(key[5:len(key) - 4], '/') AS parts
  FROM raw_objects
  WHERE starts_with(key, 'raw/') AND ends_with(key, '.klv') AND len(key) >= 8
), clips AS (
  SELECT key, parts[2] AS tier, size, content
  FROM k
  WHERE len(parts) = 3 AND parts[1] <> '' AND parts[2] <> '' AND parts[3] <> ''
), ledger AS (
  SELECT json_extract_string(line, '$.key') AS key,
         CAST(json_extract_string(line, '$.processed_at') AS TIMESTAMPTZ) AS processed_at
  FROM manifest_lines
  WHERE NOT regexp_matches(line, '^\s*$')
)
SELECT key, tier, coalesce(content, CASE WHEN size = 0 THEN ''::BLOB END) AS content
FROM clips
WHERE key NOT IN (SELECT key FROM ledger)
