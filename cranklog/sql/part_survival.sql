-- with: component_summary, latest_runs
WITH parts AS (
  SELECT type, distance_km AS km, status FROM component_summary
  WHERE distance_km IS NOT NULL AND run_id IN (SELECT run_id FROM latest_runs)
),
steps AS (
  SELECT r.type, r.km, r.retired, (SELECT count(*) FROM parts p WHERE p.type IS NOT DISTINCT FROM r.type AND p.km >= r.km) AS at_risk
  FROM (SELECT type, km, count(*) AS retired FROM parts WHERE status = 'retired' GROUP BY type, km) r
)
SELECT type, km, at_risk, retired, product(1 - retired / at_risk) OVER (PARTITION BY type ORDER BY km) AS survival FROM steps
