-- with: component_summary, components, latest_runs
WITH part AS (
  SELECT l.user_id, c.bike_id, s.type, s.id, s.status, s.distance_km
  FROM latest_runs l JOIN component_summary s ON s.run_id = l.run_id JOIN components c ON c.run_id = s.run_id AND c.id = s.id
),
paid AS (
  SELECT component_id, currency, sum(price_cents) / 100.0 AS price FROM component_purchases
  WHERE price_cents IS NOT NULL AND currency IS NOT NULL GROUP BY component_id, currency
)
SELECT user_id, bike_id, type, currency, count(DISTINCT id) AS components, CAST(sum(price) AS DOUBLE) AS spend,
       coalesce(sum(distance_km) FILTER (status = 'retired'), 0) AS retired_km,
       sum(price) FILTER (status = 'retired' AND distance_km IS NOT NULL) / nullif(sum(distance_km) FILTER (status = 'retired'), 0) AS cost_per_km
FROM part JOIN paid ON component_id = id GROUP BY user_id, bike_id, type, currency
