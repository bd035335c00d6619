WITH RECURSIVE cp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, component_id ORDER BY received_at DESC, fetch_id DESC) AS rn_
                 FROM component_payloads WHERE status = 200 AND body IS NOT NULL) WHERE rn_ = 1
),
ip AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, component_id ORDER BY received_at DESC, fetch_id DESC) AS rn_
                 FROM installation_payloads WHERE status = 200 AND installations IS NOT NULL) WHERE rn_ = 1
),
pd AS (
  SELECT cp.run_id, cp.component_id, cp.fetch_id AS component_fetch_id, ip.fetch_id AS installations_fetch_id,
         cp.received_at AS component_received_at, ip.received_at AS installations_received_at,
         CAST(len(ip.installations) AS INTEGER) AS installation_count,
         cp.body.name AS name, cp.body.type AS type, cp.body.retired_at AS retired_at
  FROM cp JOIN ip ON ip.run_id = cp.run_id AND ip.component_id = cp.component_id
)
SELECT * FROM pd
