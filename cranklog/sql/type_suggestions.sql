WITH t AS (
  SELECT lower(regexp_replace(regexp_replace(type, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS type, count(*) AS rows
  FROM component_records WHERE type IS NOT NULL GROUP BY 1
),
-- Characters as single bytes, so that the distance counts characters.
letters AS (SELECT DISTINCT unnest(string_split(string_agg(type, ''), '')) AS c FROM t),
codes AS (SELECT c, chr(CAST(row_number() OVER (ORDER BY c) AS INTEGER)) AS code FROM letters),
coded AS (
  SELECT t.type, any_value(t.rows) AS rows, coalesce(string_agg(codes.code, '' ORDER BY p.i), '') AS code
  FROM t LEFT JOIN LATERAL (SELECT unnest(range(1, length(t.type) + 1)) AS i) p ON true
  LEFT JOIN codes ON codes.c = substring(t.type, p.i, 1) GROUP BY t.type
)
SELECT a.type, b.type AS suggestion, CAST(levenshtein(a.code, b.code) AS INTEGER) AS distance, a.rows, b.rows AS suggestion_rows
FROM coded a JOIN coded b
  ON (a.rows < b.rows OR (a.rows = b.rows AND a.type > b.type)) AND levenshtein(a.code, b.code) BETWEEN 1 AND 2
