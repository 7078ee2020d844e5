SELECT 'lieux_without_caract' AS check_name, count(*) AS n_checked,
    count(*) FILTER (num_acc NOT IN (SELECT num_acc FROM accidents)) AS n_failed
FROM locations
UNION ALL
SELECT 'vehicules_without_caract', count(*), count(*) FILTER (num_acc NOT IN (SELECT num_acc FROM accidents)) FROM vehicles
UNION ALL
SELECT 'usagers_without_caract', count(*), count(*) FILTER (num_acc NOT IN (SELECT num_acc FROM accidents)) FROM people
UNION ALL
SELECT 'caract_without_lieux', count(*), count(*) FILTER (num_acc NOT IN (SELECT num_acc FROM locations)) FROM accidents
UNION ALL
SELECT 'caract_without_vehicules', count(*), count(*) FILTER (num_acc NOT IN (SELECT num_acc FROM vehicles)) FROM accidents
UNION ALL
SELECT 'caract_without_usagers', count(*), count(*) FILTER (num_acc NOT IN (SELECT num_acc FROM people)) FROM accidents
UNION ALL
SELECT 'usagers_without_vehicules', count(*), count(*) FILTER (v.num_acc IS NULL)
FROM people p LEFT JOIN vehicles v ON p.num_acc = v.num_acc AND p.id_vehicule = v.id_vehicule
