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
cg AS (
  SELECT DISTINCT component_id AS src, target_id AS dst FROM inst
  WHERE target_type = 'component' AND target_id IS NOT NULL AND target_id <> '' AND component_id IS NOT NULL
),
und AS (
  SELECT src, dst FROM cg WHERE src <> dst UNION SELECT dst, src FROM cg WHERE src <> dst
),
conn AS (
  SELECT src, dst FROM und
  UNION
  SELECT c.src, u.dst FROM conn c JOIN und u ON u.src = c.dst
),
grp AS (SELECT src AS component_id, least(src, min(dst)) AS group_id FROM conn GROUP BY src)
SELECT g.component_id, g.group_id, s.group_size FROM grp g
JOIN (SELECT group_id, count(*) AS group_size FROM grp GROUP BY group_id) s USING (group_id)
WHERE s.group_size >= 2
