-- Every value as text with its type. Adding 0 turns -0.0 into 0.0.
WITH cells AS (
    SELECT 'caract' AS table_name, {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
    FROM (SELECT * REPLACE (lat + 0 AS lat, lon + 0 AS lon) FROM caract)
    UNION ALL BY NAME
    SELECT 'lieux' AS table_name, {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM lieux
    UNION ALL BY NAME
    SELECT 'vehicules' AS table_name, {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM vehicules
    UNION ALL BY NAME
    SELECT 'usagers' AS table_name, {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM usagers
), declared AS (
    SELECT 'caract' AS table_name, column_name FROM (DESCRIBE caract)
    UNION ALL SELECT 'lieux', column_name FROM (DESCRIBE lieux)
    UNION ALL SELECT 'vehicules', column_name FROM (DESCRIBE vehicules)
    UNION ALL SELECT 'usagers', column_name FROM (DESCRIBE usagers)
)
SELECT
    table_name, column_name,
    count(cell.kind) AS n_rows,
    count(cell.kind) - count(cell.text) AS n_null,
    count(*) FILTER (trim(cell.text, ' ') = '-1') AS n_unknown,
    count(DISTINCT cell.text) AS n_distinct,
    min(CASE WHEN cell.kind = 'INTEGER' THEN cell.text::INT END) AS min_int,
    max(CASE WHEN cell.kind = 'INTEGER' THEN cell.text::INT END) AS max_int
FROM declared
LEFT JOIN (FROM cells UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))) USING (table_name, column_name)
GROUP BY table_name, column_name
