WITH
bd AS (SELECT DISTINCT run_id, position FROM bike_records),
cd AS (SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY run_id, list, position) AS rn_ FROM component_records) WHERE rn_ = 1),
raw_b AS (SELECT run_id, count(*) AS n FROM bike_records GROUP BY run_id),
raw_c AS (SELECT run_id, count(*) AS n FROM component_records GROUP BY run_id),
kv AS (
  SELECT run_id, count(*) AS key_violations FROM (
    SELECT run_id, id FROM cd GROUP BY run_id, id
    HAVING count(*) >= 2 AND count(*) FILTER (WHERE list IN ('retired', 'not_installed')) >= 1
  ) GROUP BY run_id
)
SELECT f.run_id, f.user_id, f.started_at, (coalesce(bikes_status = 200, false) AND coalesce(retired_status = 200, false) AND coalesce(not_installed_status = 200, false) AND coalesce(installed_status = 200, false)) AS complete,
  coalesce((SELECT count(*) FROM bd WHERE bd.run_id = f.run_id), 0) AS bikes,
  coalesce((SELECT count(*) FROM cd WHERE cd.run_id = f.run_id AND list = 'retired'), 0) AS retired,
  coalesce((SELECT count(*) FROM cd WHERE cd.run_id = f.run_id AND list = 'not_installed'), 0) AS not_installed,
  coalesce((SELECT count(*) FROM cd WHERE cd.run_id = f.run_id AND list = 'installed'), 0) AS installed,
  coalesce((SELECT n FROM raw_b WHERE raw_b.run_id = f.run_id), 0) + coalesce((SELECT n FROM raw_c WHERE raw_c.run_id = f.run_id), 0)
    - coalesce((SELECT count(*) FROM bd WHERE bd.run_id = f.run_id), 0) - coalesce((SELECT count(*) FROM cd WHERE cd.run_id = f.run_id), 0) AS copies,
  coalesce((SELECT key_violations FROM kv WHERE kv.run_id = f.run_id), 0) AS key_violations
FROM fetch_runs f
