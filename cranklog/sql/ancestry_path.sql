WITH RECURSIVE docs AS (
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
)
SELECT component_id, bike_id, CAST(len(path) - 1 AS INTEGER) AS depth, path FROM anc
