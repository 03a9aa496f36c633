-- Objects, bytes and empty objects per kind.
WITH p AS (
  SELECT key, size,
         string_split(key[5:len(key) - 4], '/') AS klv_parts,
         string_split(key[5:len(key) - 3], '/') AS ts_parts
  FROM raw_objects
), k AS (
  SELECT size,
    CASE
      WHEN starts_with(key, 'raw/') AND ends_with(key, '.klv') AND len(key) >= 8 AND len(klv_parts) = 3
           AND klv_parts[1] <> '' AND klv_parts[2] <> '' AND klv_parts[3] <> '' THEN 'sidecar'
      WHEN starts_with(key, 'raw/') AND ends_with(key, '.ts') AND len(key) >= 7 AND len(ts_parts) = 3
           AND ts_parts[1] <> '' AND ts_parts[2] <> '' AND ts_parts[3] <> '' THEN 'video'
      WHEN regexp_full_match(key, 'raw/[^/]+/session_summary\.json') THEN 'summary'
      WHEN ends_with(key, '/') THEN 'marker'
      ELSE 'other'
    END AS kind
  FROM p
)
SELECT kind, count(*) AS objects, CAST(sum(size) AS BIGINT) AS bytes, count(*) FILTER (WHERE size = 0) AS empty_objects
FROM k
GROUP BY kind
