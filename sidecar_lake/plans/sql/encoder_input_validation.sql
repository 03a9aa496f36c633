-- Edge detection rows the wire format cannot carry, per clip and reason.
WITH r AS (
  SELECT session_id, clip_id, tier, 'null_field' AS reason FROM edge_detections
   WHERE timestamp IS NULL OR class_name IS NULL OR confidence IS NULL OR bbox IS NULL
  UNION ALL
  SELECT session_id, clip_id, tier, 'bbox_shape' FROM edge_detections
   WHERE bbox IS NOT NULL AND (len(bbox) <> 4 OR list_count(bbox) <> len(bbox))
  UNION ALL
  SELECT session_id, clip_id, tier, 'id_range' FROM edge_detections
   WHERE frame_id < 0 OR frame_id > 4294967295 OR track_id < 0 OR track_id > 4294967295
  UNION ALL
  SELECT session_id, clip_id, tier, 'too_long' FROM edge_detections
   WHERE octet_length(encode(session_id)) > 255 OR octet_length(encode(clip_id)) > 255
      OR octet_length(encode(timestamp)) > 255 OR octet_length(encode(class_name)) > 255
)
SELECT session_id, clip_id, tier, reason, count(*) AS bad_rows
FROM r
GROUP BY ALL
