WITH matched AS (SELECT * FROM accidents JOIN people USING (num_acc)), report_rows AS (
    SELECT 'gravite_meteo' AS gold_table, count(*) AS measure FROM matched GROUP BY atm
    UNION ALL
    SELECT 'accidents_mortels', count(*)
    FROM matched JOIN locations USING (num_acc) JOIN vehicles USING (num_acc) WHERE grav = 2 GROUP BY catr, lum
    UNION ALL
    SELECT 'classement_departements', count(DISTINCT num_acc) FROM matched GROUP BY dep
    UNION ALL
    SELECT 'accidents_dep_route', count(*) FROM accidents JOIN locations USING (num_acc) GROUP BY dep, catr
    UNION ALL
    SELECT 'victimes_dep_mois', count(*) FROM matched GROUP BY dep, mois
)
SELECT gold_table, count(measure) AS n_rows, coalesce(sum(measure), 0)::BIGINT AS total
FROM (
    VALUES ('gravite_meteo'), ('accidents_mortels'), ('classement_departements'), ('accidents_dep_route'), ('victimes_dep_mois')
) AS gold (gold_table)
LEFT JOIN report_rows USING (gold_table)
GROUP BY gold_table
