WITH RECURSIVE complete AS (
  SELECT run_id, user_id, started_at FROM fetch_runs
  WHERE coalesce(bikes_status = 200, false) AND coalesce(retired_status = 200, false)
    AND coalesce(not_installed_status = 200, false) AND coalesce(installed_status = 200, false)
),
lc AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.run_id, c.list, c.position) AS rn_
    FROM component_records c WHERE c.run_id IN (SELECT run_id FROM complete)
  ) WHERE rn_ = 1
),
win AS (
  SELECT * FROM (
    SELECT lc.*, c.started_at, row_number() OVER (PARTITION BY lc.run_id, lc.id ORDER BY CASE list WHEN 'not_installed' THEN 0 WHEN 'installed' THEN 1 WHEN 'retired' THEN 2 ELSE 3 END, position) AS rn_
    FROM lc JOIN complete c ON c.run_id = lc.run_id
  ) WHERE rn_ = 1
)
SELECT l.id AS component_id, l.user_id, l.run_id, l.list AS status, l.name, l.type,
  l.usage.distance AS distance, a.first_seen, a.runs_listed
FROM (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY started_at DESC, run_id DESC) AS rl_ FROM win) WHERE rl_ = 1
) l
JOIN (SELECT id, min(started_at) AS first_seen, count(DISTINCT run_id) AS runs_listed FROM win GROUP BY id) a ON a.id = l.id
