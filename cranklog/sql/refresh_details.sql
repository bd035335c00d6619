WITH RECURSIVE lca AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.run_id, c.list, c.position) AS rn_ FROM component_records c
  ) WHERE rn_ = 1
),
stored AS (
  SELECT file_name, stored_at, body, split_part(file_name, '--', 1) AS component_id,
         ends_with(file_name, '--RETIRED.json') AS retired,
         CASE WHEN strpos(file_name, '--') > 0 THEN
           CASE WHEN ends_with(file_name, '--RETIRED.json')
                THEN regexp_replace(regexp_extract(file_name, '^.*?--(.*)\.json$', 1), '--RETIRED$', '')
                ELSE regexp_extract(file_name, '^.*?--(.*)\.json$', 1) END
         END AS stored_type
  FROM detail_files WHERE ends_with(file_name, '.json')
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY started_at DESC, run_id DESC) AS rn_ FROM fetch_runs
  ) WHERE rn_ = 1 AND coalesce(bikes_status = 200, false) AND coalesce(retired_status = 200, false)
    AND coalesce(not_installed_status = 200, false) AND coalesce(installed_status = 200, false)
),
planned AS (
  SELECT p.run_id, l.user_id, p.id AS component_id, p.list, p.type, replace(replace(p.type, '/', '-'), ' ', '-') AS safe_type FROM (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, id ORDER BY CASE list WHEN 'not_installed' THEN 0 WHEN 'installed' THEN 1 WHEN 'retired' THEN 2 ELSE 3 END, position) AS rn_ FROM lca
                   WHERE run_id IN (SELECT run_id FROM latest)) WHERE rn_ = 1
  ) p JOIN latest l ON l.run_id = p.run_id
),
flags AS (SELECT component_id, bool_or(NOT retired) AS has_active, bool_or(retired) AS has_retired FROM stored GROUP BY component_id),
plan AS (
  SELECT p.*, coalesce(f.has_active, false) AS had_active,
    CASE WHEN p.list = 'retired' THEN
           CASE WHEN coalesce(f.has_retired, false) THEN 'skip' WHEN coalesce(f.has_active, false) THEN 'retire' ELSE 'insert' END
         ELSE
           CASE WHEN coalesce(f.has_retired, false) THEN 'reactivate' WHEN coalesce(f.has_active, false) THEN 'update' ELSE 'insert' END
    END AS action
  FROM planned p LEFT JOIN flags f USING (component_id)
),
cp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, component_id ORDER BY received_at DESC, fetch_id DESC) AS rn_
                 FROM component_payloads WHERE status = 200 AND body IS NOT NULL) WHERE rn_ = 1
),
ip AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, component_id ORDER BY received_at DESC, fetch_id DESC) AS rn_
                 FROM installation_payloads WHERE status = 200 AND installations IS NOT NULL) WHERE rn_ = 1
),
pd AS (
  SELECT cp.run_id, cp.component_id, cp.fetch_id AS component_fetch_id, ip.fetch_id AS installations_fetch_id,
         cp.received_at AS component_received_at, ip.received_at AS installations_received_at,
         CAST(len(ip.installations) AS INTEGER) AS installation_count,
         cp.body.name AS name, cp.body.type AS type, cp.body.retired_at AS retired_at
  FROM cp JOIN ip ON ip.run_id = cp.run_id AND ip.component_id = cp.component_id
),
fetched AS (
  SELECT p.* FROM plan p JOIN pd ON pd.run_id = p.run_id AND pd.component_id = p.component_id WHERE p.action <> 'skip'
)
SELECT file_name, component_id, retired, 'stored' AS source, CAST(NULL AS BIGINT) AS run_id FROM stored
WHERE component_id NOT IN (SELECT component_id FROM fetched)
UNION ALL
SELECT component_id || '--' || safe_type || CASE WHEN list = 'retired' THEN '--RETIRED' ELSE '' END || '.json',
       component_id, list = 'retired', 'fetched', run_id
FROM fetched
