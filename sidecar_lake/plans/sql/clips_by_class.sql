-- Clip summaries over car detections only.
SELECT session_id, clip_id, tier, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS detections, max(confidence) AS peak_confidence, list_sort(list_distinct(list(class_name))) AS classes, 'raw/' || session_id || '/' || tier || '/' || clip_id || '.ts' AS ts_key
FROM detections
WHERE class_name = 'car'
GROUP BY session_id, clip_id, tier
ORDER BY started_at DESC, session_id, clip_id, tier
