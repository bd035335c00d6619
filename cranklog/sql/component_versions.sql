-- with: listed_components, embedded_components
WITH runs AS (
  SELECT run_id, user_id, started_at, row_number() OVER (PARTITION BY user_id ORDER BY started_at, run_id) AS n FROM fetch_runs
  WHERE coalesce(bikes_status = 200 AND retired_status = 200 AND not_installed_status = 200 AND installed_status = 200, false)
),
shown AS (
  SELECT run_id, id, arg_min({s: status, n: name, t: type}, (rank, p, o)) AS state FROM (
    SELECT run_id, id, list AS status, name, type, CASE list WHEN 'not_installed' THEN 0 WHEN 'installed' THEN 1 ELSE 2 END AS rank, position AS p, 0 AS o
    FROM listed_components
    UNION ALL
    SELECT run_id, id, 'installed', name, type, 3, bike_position, ordinal FROM embedded_components
  ) WHERE id IS NOT NULL GROUP BY run_id, id
),
grid AS (
  SELECT r.user_id, c.id, r.n, r.run_id, r.started_at, coalesce(s.state, {s: 'absent', n: NULL, t: NULL}) AS state
  FROM (SELECT user_id, id, min(n) AS first FROM shown JOIN runs USING (run_id) GROUP BY user_id, id) c
  JOIN runs r ON r.user_id = c.user_id AND r.n >= c.first
  LEFT JOIN shown s ON s.run_id = r.run_id AND s.id = c.id
),
marked AS (
  SELECT *, (n = min(n) OVER (PARTITION BY user_id, id)) OR to_json(state) <> lag(to_json(state)) OVER (PARTITION BY user_id, id ORDER BY n) AS fresh FROM grid
),
numbered AS (
  SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY user_id, id ORDER BY n ROWS UNBOUNDED PRECEDING) AS version FROM marked
),
periods AS (
  SELECT user_id, id AS component_id, CAST(version AS INTEGER) AS version, arg_min(run_id, n) AS run_id, arg_min(state, n) AS state,
         min(started_at) AS valid_from, count(*) AS runs
  FROM numbered GROUP BY user_id, id, version
)
SELECT user_id, component_id, version, run_id, state.s AS status, state.n AS name, state.t AS type, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id, component_id ORDER BY version) AS valid_to, runs
FROM periods
