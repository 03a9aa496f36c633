-- All clip summaries with their 1-based position, newest first.
WITH s AS (
  SELECT session_id, clip_id, tier, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS detections, max(confidence) AS peak_confidence, list_sort(list_distinct(list(class_name))) AS classes, 'raw/' || session_id || '/' || tier || '/' || clip_id || '.ts' AS ts_key
  FROM detections
  GROUP BY session_id, clip_id, tier
)
SELECT row_number() OVER (ORDER BY started_at DESC, session_id, clip_id, tier) AS position, *
FROM s
