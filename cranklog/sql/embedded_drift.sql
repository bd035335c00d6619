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
e1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, id ORDER BY bike_position, ordinal) AS rn_ FROM emb) WHERE rn_ = 1
),
l1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, id ORDER BY position) AS rn_ FROM lc WHERE list = 'installed') WHERE rn_ = 1
),
d AS (
  SELECT e1.run_id, e1.id, list_sort(list_filter([CASE WHEN e1.name IS DISTINCT FROM l1.name THEN 'name' END, CASE WHEN e1.type IS DISTINCT FROM l1.type THEN 'type' END, CASE WHEN e1.notes IS DISTINCT FROM l1.notes THEN 'notes' END, CASE WHEN e1.retired_at IS DISTINCT FROM l1.retired_at THEN 'retired_at' END, CASE WHEN e1.usage IS DISTINCT FROM l1.usage THEN 'usage' END, CASE WHEN e1.initial_usage IS DISTINCT FROM l1.initial_usage THEN 'initial_usage' END], lambda x: x IS NOT NULL)) AS fields
  FROM e1 JOIN l1 ON e1.run_id = l1.run_id AND e1.id = l1.id
)
SELECT * FROM d WHERE len(fields) > 0
