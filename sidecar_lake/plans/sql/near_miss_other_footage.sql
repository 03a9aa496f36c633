-- Near-miss clips with every other clip whose time span has an instant in common with theirs.
WITH clips AS (
  SELECT session_id, clip_id, tier, min(timestamp) AS s, max(timestamp) AS e FROM detections GROUP BY ALL
)
SELECT n.session_id, n.clip_id, o.session_id AS other_session_id, o.clip_id AS other_clip_id, o.tier AS other_tier,
       greatest(n.s, o.s) AS overlap_start, least(n.e, o.e) AS overlap_end,
       'raw/' || o.session_id || '/' || o.tier || '/' || o.clip_id || '.ts' AS other_ts_key
FROM clips n JOIN clips o ON n.s <= o.e AND o.s <= n.e
WHERE n.tier = 'near_misses' AND (n.session_id, n.clip_id, n.tier) <> (o.session_id, o.clip_id, o.tier)
