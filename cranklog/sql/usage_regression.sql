WITH RECURSIVE complete AS (
  SELECT run_id, user_id, started_at FROM fetch_runs
  WHERE coalesce(bikes_status = 200, false) AND coalesce(retired_status = 200, false)
    AND coalesce(not_installed_status = 200, false) AND coalesce(installed_status = 200, false)
),
lb AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT b.*, row_number() OVER (PARTITION BY b.run_id, b.position) AS rn_
    FROM bike_records b WHERE b.run_id IN (SELECT run_id FROM complete)
  ) WHERE rn_ = 1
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
SELECT id AS component_id, run_id, previous_run_id, distance, previous_distance FROM (
  SELECT id, run_id, usage.distance AS distance,
         lag(run_id) OVER (PARTITION BY id ORDER BY started_at, run_id) AS previous_run_id,
         lag(usage.distance) OVER (PARTITION BY id ORDER BY started_at, run_id) AS previous_distance
  FROM win
) WHERE previous_run_id IS NOT NULL AND distance IS NOT NULL AND previous_distance IS NOT NULL AND distance < previous_distance
