-- Well-formed clip sidecar keys split into session, tier and clip stem.
WITH k AS (
  SELECT key, size, modified_at, string_split(key[5:len(key) - 4], '/') AS parts
  FROM raw_objects
  WHERE starts_with(key, 'raw/') AND ends_with(key, '.klv') AND len(key) >= 8
), clips AS (
  SELECT key, parts[1] AS session_id, parts[2] AS tier, parts[3] AS clip_stem, size, modified_at
  FROM k
  WHERE len(parts) = 3 AND parts[1] <> '' AND parts[2] <> '' AND parts[3] <> ''
)
SELECT key, session_id, tier, clip_stem FROM clips
