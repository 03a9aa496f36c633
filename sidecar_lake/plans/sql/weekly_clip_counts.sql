-- Clips and rows per week of each clip's start and tier.
WITH c AS (
  SELECT tier, min(timestamp) AS started_at, count(*) AS n
  FROM detections
  GROUP BY session_id, clip_id, tier
)
SELECT CAST(date_trunc('week', CAST(timezone('UTC', started_at) AS DATE)) AS DATE) AS week_start, tier,
       count(*) AS clips, CAST(sum(n) AS BIGINT) AS detections
FROM c
GROUP BY ALL
