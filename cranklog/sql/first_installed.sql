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
fi AS (
  SELECT component_id, min(t) AS added_at FROM (
    SELECT component_id, (CASE WHEN added_at <> '0001-01-01T00:00:00Z' THEN (CASE WHEN regexp_matches(added_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$') THEN try_cast(added_at AS TIMESTAMPTZ) END) END) AS t FROM inst WHERE component_id IS NOT NULL
  ) WHERE t IS NOT NULL GROUP BY component_id
)
SELECT * FROM fi
