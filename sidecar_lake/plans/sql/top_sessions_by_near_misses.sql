-- The ten sessions with the most near-miss clips.
WITH s AS (
  SELECT session_id, count(DISTINCT clip_id) AS near_miss_clips, count(*) AS detections
  FROM detections
  WHERE tier = 'near_misses'
  GROUP BY session_id
)
SELECT CAST(row_number() OVER (ORDER BY near_miss_clips DESC, session_id) AS INTEGER) AS rank,
       session_id, near_miss_clips, detections
FROM s
ORDER BY rank
LIMIT 10
