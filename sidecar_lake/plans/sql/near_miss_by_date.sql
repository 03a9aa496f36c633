-- Near misses since midnight seven calendar days before 2026-12-30.
SELECT session_id, clip_id, count(*) AS detections, max(confidence) AS peak_confidence, min(timestamp) AS started_at
FROM detections
WHERE tier = 'near_misses' AND date >= DATE '2026-12-23'
GROUP BY session_id, clip_id
ORDER BY started_at DESC, session_id, clip_id
