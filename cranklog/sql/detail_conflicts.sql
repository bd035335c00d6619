WITH RECURSIVE stored AS (
  SELECT file_name, stored_at, body, split_part(file_name, '--', 1) AS component_id,
         ends_with(file_name, '--RETIRED.json') AS retired,
         CASE WHEN strpos(file_name, '--') > 0 THEN
           CASE WHEN ends_with(file_name, '--RETIRED.json')
                THEN regexp_replace(regexp_extract(file_name, '^.*?--(.*)\.json$', 1), '--RETIRED$', '')
                ELSE regexp_extract(file_name, '^.*?--(.*)\.json$', 1) END
         END AS stored_type
  FROM detail_files WHERE ends_with(file_name, '.json')
)
SELECT component_id, count(*) AS files, list_sort(list_distinct(list(stored_type))) AS types,
  bool_or(NOT retired) AS has_active, bool_or(retired) AS has_retired
FROM stored GROUP BY component_id HAVING count(*) >= 2
