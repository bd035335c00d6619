WITH per AS (SELECT type, count(*) AS rows, lower(regexp_replace(regexp_replace(type, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS folded FROM component_records GROUP BY type)
SELECT folded, type, rows FROM per WHERE folded IN (SELECT folded FROM per GROUP BY folded HAVING count(*) >= 2)
