WITH RECURSIVE lca AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.run_id, c.list, c.position) AS rn_ FROM component_records c
  ) WHERE rn_ = 1
)
SELECT run_id, list, count(*) AS rows FROM lca GROUP BY run_id, list
