-- Rows breaking each value rule, per clip and rule.
WITH r AS (
  SELECT session_id, clip_id, tier, 'confidence_range' AS rule FROM detections
   WHERE lower(CAST(confidence AS VARCHAR)) LIKE '%nan%' OR confidence < 0 OR confidence > 1
  UNION ALL
  SELECT session_id, clip_id, tier, 'inverted_box' FROM detections WHERE x2 < x1 OR y2 < y1
  UNION ALL
  SELECT session_id, clip_id, tier, 'date_mismatch' FROM detections
   WHERE date <> CAST(timezone('UTC', timestamp) AS DATE)
  UNION ALL
  SELECT session_id, clip_id, tier, 'negative_frame' FROM detections WHERE frame_id < 0
)
SELECT session_id, clip_id, tier, rule, count(*) AS rows
FROM r
GROUP BY ALL
