-- Catalog clips that cannot be written back to a sidecar, with row counts and reasons.
WITH judged AS (
  SELECT session_id, clip_id, tier,
         frame_id < 0 OR track_id < 0 OR track_id > 4294967295 AS bad_id,
         octet_length(encode(session_id)) > 255 OR octet_length(encode(clip_id)) > 255
           OR octet_length(encode(class_name)) > 255 AS bad_text
  FROM detections
)
SELECT session_id, clip_id, tier, count(*) AS rows,
       count(*) FILTER (WHERE bad_id OR bad_text) AS bad_rows,
       list_filter([CASE WHEN bool_or(bad_id) THEN 'id_range' END, CASE WHEN bool_or(bad_text) THEN 'too_long' END],
                   lambda r: r IS NOT NULL) AS reasons
FROM judged
GROUP BY session_id, clip_id, tier
HAVING bool_or(bad_id OR bad_text)
