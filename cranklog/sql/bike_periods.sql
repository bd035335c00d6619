-- with: installation_spans, installations
WITH RECURSIVE force AS (
  SELECT DISTINCT s.component_id, s.target_type, s.target_id, i.bike_id, epoch_us(s.added) AS a,
         CASE WHEN s.open THEN 9223372036854775807 ELSE epoch_us(s.removed) END AS e
  FROM installation_spans s JOIN installations i USING (file_name, ordinal)
  WHERE s.component_id IS NOT NULL AND s.added IS NOT NULL
),
placed AS (
  SELECT component_id, bike_id, a, e FROM force WHERE e > a AND target_type = 'bike' AND bike_id IS NOT NULL
  UNION
  SELECT f.component_id, p.bike_id, greatest(f.a, p.a), least(f.e, p.e)
  FROM force f JOIN placed p ON f.target_id = p.component_id AND f.a < p.e AND p.a < f.e
  WHERE f.e > f.a AND f.target_type = 'component'
),
marked AS (
  SELECT *, coalesce(a > max(e) OVER (PARTITION BY component_id, bike_id ORDER BY a, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS fresh
  FROM placed
),
numbered AS (
  SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY component_id, bike_id ORDER BY a, e ROWS UNBOUNDED PRECEDING) AS n FROM marked
)
SELECT component_id, bike_id, make_timestamp(min(a)) AS from_at,
       CASE WHEN max(e) < 9223372036854775807 THEN make_timestamp(max(e)) END AS to_at
FROM numbered GROUP BY component_id, bike_id, n
