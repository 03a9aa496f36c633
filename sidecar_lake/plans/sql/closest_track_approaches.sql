-- Per clip and pair of tracks seen in one frame: smallest distance of box centres.
WITH boxes AS (
  SELECT session_id, clip_id, tier, frame_id, track_id,
         (CAST(x1 AS DOUBLE) + x2) / 2 AS x, (CAST(y1 AS DOUBLE) + y2) / 2 AS y
  FROM detections
  WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
),
met AS (
  SELECT session_id, clip_id, tier, frame_id, a.track_id AS track_a, b.track_id AS track_b,
         sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) AS distance
  FROM boxes a JOIN boxes b USING (session_id, clip_id, tier, frame_id)
  WHERE a.track_id < b.track_id
),
per_class AS (
  SELECT session_id, clip_id, tier, track_id, class_name, count(*) AS n FROM detections GROUP BY ALL
),
main AS (
  SELECT session_id, clip_id, tier, track_id, arg_min(class_name, (-n, class_name)) AS main_class
  FROM per_class GROUP BY ALL
),
pairs AS (
  SELECT session_id, clip_id, tier, track_a, track_b, count(DISTINCT frame_id) AS shared_frames,
         min(distance) AS min_distance, arg_min(frame_id, (distance, frame_id)) AS closest_frame
  FROM met GROUP BY ALL
)
SELECT p.session_id, p.clip_id, p.tier, track_a, track_b, a.main_class AS class_a, b.main_class AS class_b,
       shared_frames, min_distance, closest_frame
FROM pairs p
JOIN main a ON (a.session_id, a.clip_id, a.tier, a.track_id) = (p.session_id, p.clip_id, p.tier, p.track_a)
JOIN main b ON (b.session_id, b.clip_id, b.tier, b.track_id) = (p.session_id, p.clip_id, p.tier, p.track_b)
