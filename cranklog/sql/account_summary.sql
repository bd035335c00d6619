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
),
docs AS (
  SELECT file_name, stored_at, body, json_extract_string(body, '$.component.id') AS detail_component_id
  FROM detail_files
  WHERE ends_with(file_name, '.json') AND json_valid(body) AND json_extract_string(body, '$.component.id') IS NOT NULL
),
el_raw AS (
  SELECT d.file_name, CAST(j.key AS INTEGER) AS ordinal, d.detail_component_id, j.value AS e
  FROM docs d, json_each(json_extract(d.body, '$.installations')) j
  WHERE json_type(d.body, '$.installations') = 'ARRAY'
),
inst AS (
  SELECT file_name, ordinal,
    json_extract_string(e, '$.id') AS id,
    json_extract_string(e, '$.user_id') AS user_id,
    json_extract_string(e, '$.component_id') AS component_id,
    json_extract_string(e, '$.target_type') AS target_type,
    json_extract_string(e, '$.target_id') AS target_id,
    nullif(json_extract_string(e, '$.bike_id'), '') AS bike_id,
    json_extract_string(e, '$.added_at') AS added_at,
    CASE WHEN json_extract_string(e, '$.removed_at') = '0001-01-01T00:00:00Z' THEN NULL ELSE json_extract_string(e, '$.removed_at') END AS removed_at,
    (CASE WHEN json_extract(e, '$.ride_tags') IS NULL THEN '[]' ELSE CAST(json_extract(e, '$.ride_tags') AS VARCHAR) END) AS ride_tags,
    (CASE WHEN json_extract(e, '$.included_ride_tags') IS NULL THEN '[]' ELSE CAST(json_extract(e, '$.included_ride_tags') AS VARCHAR) END) AS included_ride_tags,
    (CASE WHEN json_extract(e, '$.excluded_ride_tags') IS NULL THEN '[]' ELSE CAST(json_extract(e, '$.excluded_ride_tags') AS VARCHAR) END) AS excluded_ride_tags
  FROM el_raw
),
edges AS (
  SELECT component_id AS src,
         row_number() OVER (PARTITION BY component_id ORDER BY file_name, ordinal) AS k,
         CASE WHEN target_type = 'bike' AND bike_id IS NOT NULL THEN bike_id END AS bike,
         CASE WHEN target_type = 'component' AND target_id IS NOT NULL AND target_id <> '' AND target_id <> component_id
              THEN target_id END AS dst
  FROM inst WHERE component_id IS NOT NULL
),
ue AS (SELECT * FROM edges WHERE bike IS NOT NULL OR dst IS NOT NULL),
paths AS (
  SELECT DISTINCT src AS start, src AS node, CAST([] AS BIGINT[]) AS seq, [src] AS path FROM ue
  UNION ALL
  SELECT p.start, e.dst, list_append(p.seq, e.k), list_append(p.path, e.dst)
  FROM paths p JOIN ue e ON e.src = p.node
  WHERE e.dst IS NOT NULL AND NOT list_contains(p.path, e.dst)
),
anc AS (
  SELECT p.start AS component_id,
         arg_min(e.bike, list_append(p.seq, e.k)) AS bike_id,
         arg_min(p.path, list_append(p.seq, e.k)) AS path
  FROM paths p JOIN ue e ON e.src = p.node AND e.bike IS NOT NULL
  GROUP BY p.start
),
resolved AS (
  SELECT n.component_id, anc.bike_id
  FROM (SELECT DISTINCT component_id FROM inst WHERE component_id IS NOT NULL) n
  LEFT JOIN anc USING (component_id)
),
parents AS (
  SELECT component_id, target_id AS parent_component_id FROM (
    SELECT component_id, target_id, row_number() OVER (PARTITION BY component_id ORDER BY file_name, ordinal) AS rn_
    FROM inst WHERE target_type = 'component' AND component_id IS NOT NULL
  ) WHERE rn_ = 1
),
crows AS (
  SELECT run_id, id, name, type, notes, user_id, 'installed' AS status, enclosing_bike_id, source, retired_at FROM occ
  UNION ALL
  SELECT run_id, id, name, type, notes, user_id, list AS status, NULL AS enclosing_bike_id, 'listed' AS source, retired_at
  FROM lc WHERE list IN ('retired', 'not_installed')
),
comps AS (
  SELECT r.run_id, r.id, r.name, r.type, coalesce(r.notes, '') AS notes, r.user_id, r.status,
         CASE WHEN r.source = 'embedded' THEN r.enclosing_bike_id ELSE rs.bike_id END AS bike_id,
         CASE WHEN r.source = 'embedded' THEN NULL ELSE pa.parent_component_id END AS parent_component_id,
         (CASE WHEN r.retired_at = '0001-01-01T00:00:00Z' THEN NULL ELSE r.retired_at END) AS retired_at
  FROM crows r LEFT JOIN resolved rs ON rs.component_id = r.id LEFT JOIN parents pa ON pa.component_id = r.id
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
SELECT ch.user_id, ch.run_id,
  (SELECT count(*) FROM lb WHERE lb.run_id = ch.run_id) AS bikes,
  (SELECT count(*) FROM comps c WHERE c.run_id = ch.run_id AND c.status = 'installed') AS installed,
  (SELECT count(*) FROM comps c WHERE c.run_id = ch.run_id AND c.status = 'retired') AS retired,
  (SELECT count(*) FROM comps c WHERE c.run_id = ch.run_id AND c.status = 'not_installed') AS not_installed,
  coalesce((SELECT sum(usage.distance) FROM lb WHERE lb.run_id = ch.run_id AND (usage IS NOT NULL AND (usage.rides IS NOT NULL OR usage.distance IS NOT NULL OR usage.moving_time IS NOT NULL OR usage.elevation_gain IS NOT NULL))), 0) / 1000.0 AS total_km
FROM chosen ch
