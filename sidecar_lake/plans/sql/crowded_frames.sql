-- Frames holding at least five detections.
SELECT session_id, clip_id, tier, frame_id, count(*) AS detections,
       count(DISTINCT track_id) AS tracks,
       list_sort(list_distinct(list(class_name))) AS classes,
       min(timestamp) AS timestamp
FROM detections
GROUP BY session_id, clip_id, tier, frame_id
HAVING count(*) >= 5
