-- Clips whose peak confidence stays below 0.5.
WITH s AS (
  SELECT session_id, clip_id, tier, max(confidence) AS peak_confidence, count(*) AS detections,
         min(timestamp) AS started_at
  FROM detections
  GROUP BY session_id, clip_id, tier
)
SELECT session_id, clip_id, tier, peak_confidence, detections, started_at,
       'raw/' || session_id || '/' || tier || '/' || clip_id || '.ts' AS ts_key
FROM s
WHERE lower(CAST(peak_confidence AS VARCHAR)) NOT LIKE '%nan%' AND peak_confidence < CAST(0.5 AS FLOAT)
