-- Frame range and frames without a detection per clip.
SELECT session_id, clip_id, tier, min(frame_id) AS first_frame, max(frame_id) AS last_frame,
       count(DISTINCT frame_id) AS frames_with_detections,
       CAST(max(frame_id) AS BIGINT) - min(frame_id) + 1 - count(DISTINCT frame_id) AS missing_frames
FROM detections
GROUP BY session_id, clip_id, tier
