-- Distinct tracks and the longest track's frame span per clip.
WITH t AS (
  SELECT session_id, clip_id, tier, track_id,
         CAST(max(frame_id) AS BIGINT) - min(frame_id) + 1 AS span
  FROM detections
  GROUP BY session_id, clip_id, tier, track_id
)
SELECT session_id, clip_id, tier, count(*) AS tracks, max(span) AS longest_track_frames
FROM t
GROUP BY session_id, clip_id, tier
