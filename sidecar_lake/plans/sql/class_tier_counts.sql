-- Detections per class and tier.
SELECT class_name, tier, count(*) AS detections
FROM detections
GROUP BY class_name, tier
ORDER BY class_name, detections DESC, tier
