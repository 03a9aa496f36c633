-- Detections per class, most frequent first.
SELECT class_name, count(*) AS detections
FROM detections
GROUP BY class_name
ORDER BY detections DESC, class_name
