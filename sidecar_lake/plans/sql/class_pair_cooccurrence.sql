-- Clips holding both of two different classes, overall and in near misses.
WITH c AS (
  SELECT DISTINCT session_id, clip_id, tier, class_name FROM detections
)
SELECT a.class_name AS class_a, b.class_name AS class_b,
       count(*) AS clips, count(*) FILTER (WHERE a.tier = 'near_misses') AS near_miss_clips
FROM c a
JOIN c b ON a.session_id = b.session_id AND a.clip_id = b.clip_id AND a.tier = b.tier
        AND a.class_name < b.class_name
GROUP BY a.class_name, b.class_name
