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
fb AS (
  SELECT * FROM (SELECT lb.*, c.started_at, row_number() OVER (PARTITION BY lb.run_id, lb.id ORDER BY position) AS rn_
                 FROM lb JOIN complete c ON c.run_id = lb.run_id) WHERE rn_ = 1
),
lg AS (
  SELECT id, run_id, started_at, usage.rides AS rides, usage.distance AS distance,
         lag(run_id) OVER w AS previous_run_id, lag(started_at) OVER w AS previous_started_at,
         lag(usage.rides) OVER w AS previous_rides, lag(usage.distance) OVER w AS previous_distance
  FROM fb WINDOW w AS (PARTITION BY id ORDER BY started_at, run_id)
)
SELECT id AS bike_id, run_id, previous_run_id, ((epoch_us(started_at) - epoch_us(previous_started_at)) / 86400000000.0) AS days,
       rides - previous_rides AS rides_delta, (distance - previous_distance) / 1000.0 AS distance_km_delta
FROM lg WHERE previous_run_id IS NOT NULL
