WITH came AS (
  SELECT run_id, component_id, 'component' AS kind, fetch_id, received_at FROM component_payloads WHERE status = 200 AND body IS NOT NULL
  UNION ALL
  SELECT run_id, component_id, 'installations', fetch_id, received_at FROM installation_payloads WHERE status = 200 AND installations IS NOT NULL
),
timely AS (SELECT c.* FROM came c JOIN fetch_runs f USING (run_id) WHERE c.received_at <= f.started_at + INTERVAL 24 HOUR)
SELECT run_id, component_id, CASE min(kind) WHEN 'component' THEN 'installations' ELSE 'component' END AS missing,
       arg_max(fetch_id, (received_at, fetch_id)) AS fetch_id, max(received_at) AS received_at
FROM timely GROUP BY run_id, component_id HAVING count(DISTINCT kind) = 1
