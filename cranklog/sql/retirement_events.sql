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
emb AS (
  SELECT run_id, bike_position, enclosing_bike_id, ordinal,
         c.id AS id, c.name AS name, c.type AS type, c.user_id AS user_id, c.notes AS notes,
         c.retired_at AS retired_at, c.usage AS usage, c.initial_usage AS initial_usage
  FROM (
    SELECT lb.run_id, lb.position AS bike_position, lb.id AS enclosing_bike_id,
           generate_subscripts(lb.components, 1) - 1 AS ordinal, unnest(lb.components) AS c
    FROM lb
  )
),
stat AS (
  SELECT run_id, id, CASE min(r) WHEN 0 THEN 'not_installed' WHEN 1 THEN 'installed' WHEN 2 THEN 'retired' ELSE 'installed' END AS status FROM (
    SELECT run_id, id, CASE list WHEN 'not_installed' THEN 0 WHEN 'installed' THEN 1 WHEN 'retired' THEN 2 ELSE 3 END AS r FROM lc
    UNION ALL
    SELECT run_id, id, 3 FROM emb
  ) GROUP BY run_id, id
),
pairs AS (
  SELECT run_id, previous_run_id, user_id FROM (
    SELECT run_id, user_id, lag(run_id) OVER (PARTITION BY user_id ORDER BY started_at, run_id) AS previous_run_id FROM complete
  ) WHERE previous_run_id IS NOT NULL
),
paired AS (
  SELECT coalesce(a.later, b.later) AS run_id, coalesce(a.previous_run_id, b.previous_run_id) AS previous_run_id,
         coalesce(a.id, b.id) AS id, coalesce(a.from_status, 'absent') AS from_status, coalesce(b.to_status, 'absent') AS to_status
  FROM (SELECT p.run_id AS later, p.previous_run_id, s.id, s.status AS from_status FROM pairs p JOIN stat s ON s.run_id = p.previous_run_id) a
  FULL OUTER JOIN (SELECT p.run_id AS later, p.previous_run_id, s.id, s.status AS to_status FROM pairs p JOIN stat s ON s.run_id = p.run_id) b
    ON a.later = b.later AND a.previous_run_id = b.previous_run_id AND a.id = b.id
),
rr AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, id ORDER BY position) AS rn_ FROM lc WHERE list = 'retired') WHERE rn_ = 1
)
SELECT p.run_id, p.id AS component_id, rr.user_id, p.from_status AS previous_status, rr.type, (CASE WHEN rr.retired_at <> '0001-01-01T00:00:00Z' THEN (CASE WHEN regexp_matches(rr.retired_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$') THEN try_cast(rr.retired_at AS TIMESTAMPTZ) END) END) AS retired
FROM paired p JOIN rr ON rr.run_id = p.run_id AND rr.id = p.id
WHERE p.to_status = 'retired' AND p.from_status <> 'retired'
