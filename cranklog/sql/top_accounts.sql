WITH RECURSIVE lca AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.run_id, c.list, c.position) AS rn_ FROM component_records c
  ) WHERE rn_ = 1
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, user_id) AS INTEGER) AS rank, user_id, rows, runs FROM (
  SELECT user_id, count(*) AS rows, count(DISTINCT run_id) AS runs FROM lca GROUP BY user_id
) ORDER BY rows DESC, user_id LIMIT 10
