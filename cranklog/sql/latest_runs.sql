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
inst_ids AS (
  SELECT DISTINCT run_id, id FROM (SELECT run_id, id FROM emb UNION ALL SELECT run_id, id FROM lc WHERE list = 'installed')
),
krows AS (
  SELECT run_id, id FROM inst_ids
  UNION ALL
  SELECT run_id, id FROM lc WHERE list IN ('retired', 'not_installed')
),
bad AS (
  SELECT DISTINCT run_id FROM (
    SELECT run_id FROM krows GROUP BY run_id, id HAVING count(*) >= 2
    UNION ALL
    SELECT run_id FROM lb GROUP BY run_id, id HAVING count(*) >= 2
  )
),
passing AS (SELECT * FROM complete WHERE run_id NOT IN (SELECT run_id FROM bad)),
chosen AS (
  SELECT user_id, run_id, started_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY started_at DESC, run_id DESC) AS rn_ FROM passing
  ) WHERE rn_ = 1
)
SELECT f.user_id, f.runs, f.complete_runs, ch.run_id, ch.started_at FROM (
  SELECT user_id, count(*) AS runs,
         count(*) FILTER (WHERE coalesce(bikes_status = 200, false) AND coalesce(retired_status = 200, false)
                          AND coalesce(not_installed_status = 200, false) AND coalesce(installed_status = 200, false)) AS complete_runs
  FROM fetch_runs GROUP BY user_id
) f LEFT JOIN chosen ch USING (user_id)
