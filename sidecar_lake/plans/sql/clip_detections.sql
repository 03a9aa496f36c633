-- Every row of clip_0001 of the long dock session, in frame order.
SELECT row_number() OVER (ORDER BY tier, frame_id, track_id, timestamp, class_name, confidence, x1, y1, x2, y2) AS seq, *
FROM detections
WHERE session_id = 'dock-03_20260901T000000' AND clip_id = 'clip_0001'
