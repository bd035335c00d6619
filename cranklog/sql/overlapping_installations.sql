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
spans AS (
  SELECT file_name, ordinal, id, component_id, target_type, target_id,
         (CASE WHEN added_at <> '0001-01-01T00:00:00Z' THEN (CASE WHEN regexp_matches(added_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$') THEN try_cast(added_at AS TIMESTAMPTZ) END) END) AS added, (CASE WHEN removed_at <> '0001-01-01T00:00:00Z' THEN (CASE WHEN regexp_matches(removed_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$') THEN try_cast(removed_at AS TIMESTAMPTZ) END) END) AS removed,
         (removed_at IS NULL OR removed_at = '0001-01-01T00:00:00Z') AS open,
         ((epoch_us((CASE WHEN removed_at <> '0001-01-01T00:00:00Z' THEN (CASE WHEN regexp_matches(removed_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$') THEN try_cast(removed_at AS TIMESTAMPTZ) END) END)) - epoch_us((CASE WHEN added_at <> '0001-01-01T00:00:00Z' THEN (CASE WHEN regexp_matches(added_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$') THEN try_cast(added_at AS TIMESTAMPTZ) END) END))) / 86400000000.0) AS span_days
  FROM inst
),
base AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name, ordinal) AS rn_ FROM spans WHERE id IS NOT NULL
  ) WHERE rn_ = 1 AND added IS NOT NULL AND (open OR removed IS NOT NULL) AND component_id IS NOT NULL
),
iv AS (SELECT component_id, id, added, CASE WHEN open THEN NULL ELSE removed END AS e FROM base)
SELECT a.component_id, a.id AS first_id, b.id AS second_id, greatest(a.added, b.added) AS overlap_start,
       CASE WHEN a.e IS NULL THEN b.e WHEN b.e IS NULL THEN a.e ELSE least(a.e, b.e) END AS overlap_end
FROM iv a JOIN iv b ON a.component_id = b.component_id AND a.id < b.id
WHERE (b.e IS NULL OR a.added < b.e) AND (a.e IS NULL OR b.added < a.e)
