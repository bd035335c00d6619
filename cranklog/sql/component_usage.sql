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
cand AS (
  SELECT run_id, 0 AS s, bike_position AS p, ordinal AS o, 'embedded' AS source, enclosing_bike_id,
         id, name, type, user_id, notes, retired_at, usage, initial_usage FROM emb
  UNION ALL
  SELECT run_id, 1, position, 0, 'installed', NULL,
         id, name, type, user_id, notes, retired_at, usage, initial_usage FROM lc WHERE list = 'installed'
),
occ AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, id ORDER BY s, p, o) AS rn_ FROM cand
  ) WHERE rn_ = 1
),
fe AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, id ORDER BY p, o) AS rn_ FROM cand WHERE s = 0
  ) WHERE rn_ = 1
),
usrc AS (
  SELECT run_id, id, s, p, o, usage, initial_usage FROM fe
  UNION ALL
  SELECT run_id, id, s, p, o, usage, initial_usage FROM cand WHERE s = 1
),
uun AS (
  SELECT run_id, id, s, p, o, 'current' AS usage_type, usage AS u FROM usrc
  UNION ALL
  SELECT run_id, id, s, p, o, 'initial' AS usage_type, initial_usage AS u FROM usrc
),
ufirst AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, id, usage_type ORDER BY s, p, o) AS rn_
    FROM uun WHERE (u IS NOT NULL AND (u.rides IS NOT NULL OR u.distance IS NOT NULL OR u.moving_time IS NOT NULL OR u.elevation_gain IS NOT NULL))
  ) WHERE rn_ = 1
),
uinact AS (
  SELECT run_id, id, 'current' AS usage_type, usage AS u FROM lc WHERE list IN ('retired', 'not_installed')
  UNION ALL
  SELECT run_id, id, 'initial' AS usage_type, initial_usage AS u FROM lc WHERE list IN ('retired', 'not_installed')
),
cu AS (
  SELECT run_id, id AS component_id, usage_type, u.rides AS rides, u.distance AS distance, u.moving_time AS moving_time, u.elevation_gain AS elevation_gain FROM ufirst
  UNION ALL
  SELECT run_id, id AS component_id, usage_type, u.rides AS rides, u.distance AS distance, u.moving_time AS moving_time, u.elevation_gain AS elevation_gain FROM uinact WHERE (u IS NOT NULL AND (u.rides IS NOT NULL OR u.distance IS NOT NULL OR u.moving_time IS NOT NULL OR u.elevation_gain IS NOT NULL))
)
SELECT * FROM cu
