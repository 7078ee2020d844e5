-- Wrapping a value in a list makes null count as a value.
WITH per_table AS (
    SELECT 'caract' AS table_name, count(*) AS repeated_keys, count(nullif(COLUMNS(* EXCLUDE (num_acc)), 1))
    FROM (
        SELECT num_acc, count(DISTINCT [COLUMNS(* EXCLUDE (num_acc))])
        FROM valid_accidents GROUP BY num_acc HAVING count(*) > 1
    )
    UNION ALL BY NAME
    SELECT 'lieux' AS table_name, count(*) AS repeated_keys, count(nullif(COLUMNS(* EXCLUDE (num_acc)), 1))
    FROM (
        SELECT num_acc, count(DISTINCT [COLUMNS(* EXCLUDE (num_acc))])
        FROM lieux WHERE num_acc IS NOT NULL GROUP BY num_acc HAVING count(*) > 1
    )
    UNION ALL BY NAME
    SELECT 'vehicules' AS table_name, count(*) AS repeated_keys, count(nullif(COLUMNS(* EXCLUDE (num_acc)), 1))
    FROM (
        SELECT num_acc, count(DISTINCT [COLUMNS(* EXCLUDE (num_acc, id_vehicule))])
        FROM vehicules WHERE num_acc IS NOT NULL GROUP BY num_acc, id_vehicule HAVING count(*) > 1
    )
    UNION ALL BY NAME
    SELECT 'usagers' AS table_name, count(*) AS repeated_keys, count(nullif(COLUMNS(* EXCLUDE (num_acc)), 1))
    FROM (
        SELECT num_acc, count(DISTINCT [COLUMNS(* EXCLUDE (num_acc, id_usager))])
        FROM valid_people GROUP BY num_acc, id_usager HAVING count(*) > 1
    )
)
SELECT table_name, column_name, repeated_keys, conflicting_keys
FROM per_table UNPIVOT (conflicting_keys FOR column_name IN (COLUMNS(* EXCLUDE (table_name, repeated_keys))))
