-- Clips whose rows span two or more date partitions.
SELECT session_id, clip_id, tier, count(DISTINCT date) AS dates, min(date) AS first_date,
       max(date) AS last_date, count(*) AS rows
FROM detections
GROUP BY session_id, clip_id, tier
HAVING count(DISTINCT date) >= 2
