-- Per track: frame and time range, rows, main class and mean confidence.
WITH per_class AS (
  SELECT session_id, clip_id, tier, track_id, class_name, count(*) AS n
  FROM detections
  GROUP BY ALL
),
main AS (
  SELECT session_id, clip_id, tier, track_id,
         arg_min(class_name, (-n, class_name)) AS main_class
  FROM per_class
  GROUP BY ALL
)
SELECT d.session_id, d.clip_id, d.tier, d.track_id,
       min(frame_id) AS first_frame, max(frame_id) AS last_frame,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       count(*) AS detections, any_value(m.main_class) AS main_class,
       avg(CAST(confidence AS DOUBLE)) FILTER (WHERE lower(CAST(confidence AS VARCHAR)) NOT LIKE '%nan%') AS mean_confidence
FROM detections d
JOIN main m USING (session_id, clip_id, tier, track_id)
GROUP BY d.session_id, d.clip_id, d.tier, d.track_id
