-- Per session: clips, near-miss clips, rows, time span and classes.
SELECT session_id,
       count(DISTINCT (clip_id, tier)) AS clips,
       count(DISTINCT clip_id) FILTER (WHERE tier = 'near_misses') AS near_miss_clips,
       count(*) AS detections,
       min(timestamp) AS first_seen,
       max(timestamp) AS last_seen,
       list_sort(list_distinct(list(class_name))) AS classes
FROM detections
GROUP BY session_id
