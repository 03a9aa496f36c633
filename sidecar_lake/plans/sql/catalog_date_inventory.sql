-- Rows, clips, near-miss clips and sessions per date partition.
SELECT date, count(*) AS rows, count(DISTINCT (session_id, clip_id, tier)) AS clips,
       count(DISTINCT (session_id, clip_id)) FILTER (WHERE tier = 'near_misses') AS near_miss_clips,
       count(DISTINCT session_id) AS sessions
FROM detections
GROUP BY date
