-- The default ad-hoc statement: detections and peak confidence per tier and class since 2026-12-01.
SELECT tier, class_name, count(*) AS detections, max(confidence) AS peak_confidence
FROM detections
WHERE timestamp >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
GROUP BY tier, class_name
