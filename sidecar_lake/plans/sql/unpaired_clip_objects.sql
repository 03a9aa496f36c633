-- Sidecars without their video and videos without their sidecar.
WITH p AS (
  SELECT key, string_split(key[5:len(key) - 4], '/') AS kp, string_split(key[5:len(key) - 3], '/') AS tp
  FROM raw_objects
), s AS (
  SELECT key, kp[1] AS session_id, kp[2] AS tier, kp[3] AS clip_stem FROM p
  WHERE starts_with(key, 'raw/') AND ends_with(key, '.klv') AND len(key) >= 8 AND len(kp) = 3
    AND kp[1] <> '' AND kp[2] <> '' AND kp[3] <> ''
), v AS (
  SELECT key, tp[1] AS session_id, tp[2] AS tier, tp[3] AS clip_stem FROM p
  WHERE starts_with(key, 'raw/') AND ends_with(key, '.ts') AND len(key) >= 7 AND len(tp) = 3
    AND tp[1] <> '' AND tp[2] <> '' AND tp[3] <> ''
)
SELECT key, session_id, tier, clip_stem, 'video' AS missing FROM s
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.session_id = s.session_id AND v.tier = s.tier AND v.clip_stem = s.clip_stem)
UNION ALL
SELECT key, session_id, tier, clip_stem, 'sidecar' AS missing FROM v
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.session_id = v.session_id AND s.tier = v.tier AND s.clip_stem = v.clip_stem)
