WITH RECURSIVE complete AS (
  SELECT run_id, user_id, started_at FROM fetch_runs
  WHERE coalesce(bikes_status = 200, false) AND coalesce(retired_status = 200, false)
    AND coalesce(not_installed_status = 200, false) AND coalesce(installed_status = 200, false)
)
SELECT id AS component_id, run_id, user_id, type, (CASE WHEN retired_at <> '0001-01-01T00:00:00Z' THEN (CASE WHEN regexp_matches(retired_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$') THEN try_cast(retired_at AS TIMESTAMPTZ) END) END) AS retired FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.id ORDER BY r.started_at, c.run_id, c.position) AS rn_
  FROM component_records c JOIN complete r ON r.run_id = c.run_id WHERE c.list = 'retired'
) WHERE rn_ = 1
