WITH rows AS (
  SELECT run_id, component_id, received_at, status, 'component' AS kind FROM component_payloads
  UNION ALL
  SELECT run_id, component_id, received_at, status, 'installations' FROM installation_payloads
),
per AS (
  SELECT run_id, kind, component_id, count(*) AS fetches, count(*) FILTER (WHERE status = 200) AS ok,
         min(received_at) FILTER (WHERE status <> 200) AS first_fail, max(received_at) FILTER (WHERE status = 200) AS last_ok
  FROM rows GROUP BY ALL
)
SELECT run_id, kind, sum(fetches) AS fetches, sum(ok) AS ok, sum(fetches) - sum(ok) AS failed, count(*) AS components,
       count(*) FILTER (WHERE first_fail IS NOT NULL AND last_ok > first_fail) AS recovered,
       count(*) FILTER (WHERE ok = 0) AS never_ok
FROM per GROUP BY run_id, kind
