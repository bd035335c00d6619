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
)
SELECT run_id, bike_position, ordinal, id, name, type, user_id, coalesce(notes, '') AS notes,
       'installed' AS status, enclosing_bike_id AS bike_id, CAST(NULL AS VARCHAR) AS parent_component_id,
       (CASE WHEN retired_at = '0001-01-01T00:00:00Z' THEN NULL ELSE retired_at END) AS retired_at
FROM emb
