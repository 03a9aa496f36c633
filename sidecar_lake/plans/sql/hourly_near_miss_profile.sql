-- Near-miss share of clips by the UTC hour of each clip's start.
WITH c AS (
  SELECT tier, min(timestamp) AS started_at
  FROM detections
  GROUP BY session_id, clip_id, tier
)
SELECT CAST(hour(timezone('UTC', started_at)) AS INTEGER) AS hour, count(*) AS clips,
       count(*) FILTER (WHERE tier = 'near_misses') AS near_miss_clips,
       CAST(count(*) FILTER (WHERE tier = 'near_misses') AS DOUBLE) / count(*) AS near_miss_share
FROM c
GROUP BY ALL
