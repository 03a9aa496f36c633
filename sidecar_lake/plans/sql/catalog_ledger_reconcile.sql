-- Clip keys missing from the listing, the ledger or the catalog.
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
),
cat AS (
  SELECT DISTINCT 'raw/' || session_id || '/' || tier || '/' || clip_id || '.klv' AS key FROM detections
),
u AS (
  SELECT key FROM clips UNION SELECT key FROM ledger UNION SELECT key FROM cat
)
SELECT key,
       key IN (SELECT key FROM clips) AS in_listing,
       key IN (SELECT key FROM ledger) AS in_ledger,
       key IN (SELECT key FROM cat) AS in_catalog
FROM u
WHERE NOT (key IN (SELECT key FROM clips) AND key IN (SELECT key FROM ledger) AND key IN (SELECT key FROM cat))
