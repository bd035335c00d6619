-- with: bike_periods, bike_usage
WITH readings AS (
  SELECT bike_id, started_at, arg_min(distance, (-run_id, position)) / 1000 AS km
  FROM bike_usage JOIN fetch_runs USING (run_id) WHERE distance IS NOT NULL GROUP BY bike_id, started_at
),
starts AS (
  SELECT p.component_id, p.bike_id, p.from_at, arg_max(r.km, r.started_at) AS km, max(r.started_at) AS read_at
  FROM bike_periods p JOIN readings r ON r.bike_id = p.bike_id AND epoch_us(r.started_at) <= epoch_us(p.from_at) GROUP BY ALL
),
ends AS (
  SELECT p.component_id, p.bike_id, p.from_at, arg_max(r.km, r.started_at) AS km, max(r.started_at) AS read_at
  FROM bike_periods p JOIN readings r ON r.bike_id = p.bike_id AND (p.to_at IS NULL OR epoch_us(r.started_at) <= epoch_us(p.to_at)) GROUP BY ALL
)
SELECT p.component_id, p.bike_id, p.from_at, p.to_at, s.km AS start_km, e.km AS end_km,
       s.read_at AS start_read_at, e.read_at AS end_read_at, e.km - s.km AS distance_km
FROM bike_periods p LEFT JOIN starts s USING (component_id, bike_id, from_at) LEFT JOIN ends e USING (component_id, bike_id, from_at)
