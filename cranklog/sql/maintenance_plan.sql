-- with: component_summary, components, latest_runs, fleet_lifetime, bike_usage_growth
WITH part AS (
  SELECT l.run_id, l.user_id, c.bike_id, s.type, s.id, s.status, s.distance_km
  FROM latest_runs l JOIN component_summary s ON s.run_id = l.run_id JOIN components c ON c.run_id = s.run_id AND c.id = s.id
),
fleet AS (SELECT type, avg(CAST(round(distance_km * 100) AS BIGINT)) / 100 AS km FROM part WHERE status = 'retired' GROUP BY type),
due AS (
  SELECT p.*, coalesce(b.avg_km_at_retirement, f.km) AS expected_km,
         CASE WHEN b.avg_km_at_retirement IS NOT NULL THEN 'bike' WHEN f.km IS NOT NULL THEN 'fleet' ELSE 'none' END AS basis,
         g.distance_km_delta / nullif(g.days, 0) AS km_per_day
  FROM part p
  LEFT JOIN fleet_lifetime b ON b.user_id = p.user_id AND b.bike_id = p.bike_id AND b.type IS NOT DISTINCT FROM p.type
  LEFT JOIN fleet f ON f.type IS NOT DISTINCT FROM p.type
  LEFT JOIN bike_usage_growth g ON g.run_id = p.run_id AND g.bike_id = p.bike_id
  WHERE p.status = 'installed'
)
SELECT run_id, id AS component_id, user_id, bike_id, type, distance_km, expected_km, basis,
       expected_km - coalesce(distance_km, 0) AS remaining_km, km_per_day,
       CASE WHEN km_per_day > 0 THEN (expected_km - coalesce(distance_km, 0)) / km_per_day END AS days_left
FROM due
