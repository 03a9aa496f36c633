-- Per sync run: clips listed, marked as processed and failed, and rows written.
WITH runs AS (SELECT DISTINCT ON (run_id) * FROM sync_runs),
ledger AS (
  SELECT manifest, json_extract_string(line, '$.key') AS key
  FROM manifest_lines
  WHERE NOT regexp_matches(line, '^\s*$')
),
objects AS (SELECT run_id, unnest(ledger_objects) AS manifest FROM runs),
processed AS (
  SELECT run_id, count(DISTINCT key) AS n FROM objects JOIN ledger USING (manifest) GROUP BY run_id
),
failed AS (SELECT run_id, count(DISTINCT key) AS n FROM quarantine_log GROUP BY run_id),
written AS (
  SELECT run_id, sum(f.rows) AS n FROM (SELECT run_id, unnest(files) AS f FROM runs) GROUP BY run_id
),
ids AS (SELECT run_id FROM runs UNION SELECT run_id FROM quarantine_log)
SELECT run_id, started_at, finished_at, listed,
       coalesce(p.n, 0) AS processed, coalesce(f.n, 0) AS failed, CAST(coalesce(w.n, 0) AS BIGINT) AS rows_written
FROM ids
LEFT JOIN runs USING (run_id)
LEFT JOIN processed p USING (run_id)
LEFT JOIN failed f USING (run_id)
LEFT JOIN written w USING (run_id)
