-- Per clip with repeated rows: rows, distinct rows and extra copies.
WITH r AS (
  SELECT session_id, clip_id, tier, count(*) AS copies
  FROM detections
  GROUP BY session_id, clip_id, tier, frame_id, timestamp, track_id, class_name,
           confidence, x1, y1, x2, y2, date
)
SELECT session_id, clip_id, tier, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) AS BIGINT) - count(*) AS extra_copies
FROM r
GROUP BY session_id, clip_id, tier
HAVING sum(copies) > count(*)
