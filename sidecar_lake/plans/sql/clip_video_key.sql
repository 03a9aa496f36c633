-- Every catalog clip with the object key of its video.
SELECT DISTINCT session_id, clip_id, tier, 'raw/' || session_id || '/' || tier || '/' || clip_id || '.ts' AS ts_key
FROM detections
