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
)
SELECT run_id, position, id AS bike_id, strava_bike.strava_id AS strava_id,
       strava_bike.brand_name AS brand_name, strava_bike.model_name AS model_name
FROM lb WHERE (strava_bike IS NOT NULL AND (strava_bike.strava_id IS NOT NULL OR strava_bike.brand_name IS NOT NULL OR strava_bike.model_name IS NOT NULL))
