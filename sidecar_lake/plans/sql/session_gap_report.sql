-- Largest gap between consecutive clips per session (start minus the previous clip's end).
WITH c AS (
  SELECT session_id, clip_id, tier, min(timestamp) AS started_at, max(timestamp) AS ended_at
  FROM detections
  GROUP BY session_id, clip_id, tier
), g AS (
  SELECT session_id, started_at,
         lag(ended_at) OVER (PARTITION BY session_id ORDER BY started_at, ended_at, clip_id, tier) AS prev_end
  FROM c
), s AS (
  SELECT session_id, started_at, prev_end,
         (epoch_us(started_at) - epoch_us(prev_end)) / 1000000.0 AS gap
  FROM g
)
SELECT session_id, count(*) AS clips, max(gap) AS largest_gap_seconds,
       arg_max(prev_end, (gap, started_at)) FILTER (WHERE gap IS NOT NULL) AS gap_start,
       arg_max(started_at, (gap, started_at)) FILTER (WHERE gap IS NOT NULL) AS gap_end
FROM s
GROUP BY session_id
