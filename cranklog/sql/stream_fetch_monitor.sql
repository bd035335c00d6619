WITH rows AS (
  SELECT received_at, status, 'component' AS kind FROM component_payloads
  UNION ALL
  SELECT received_at, status, 'installations' FROM installation_payloads
)
SELECT date_trunc('hour', received_at) AS window_start, kind, status, count(*) AS fetches FROM rows GROUP BY ALL
