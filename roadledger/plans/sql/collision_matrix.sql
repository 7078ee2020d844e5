WITH paired AS (SELECT num_acc, id_vehicule, catv FROM vehicles QUALIFY count(*) OVER (PARTITION BY num_acc) = 2)
SELECT
    own.catv,
    other.catv AS other_catv,
    count(DISTINCT (own.num_acc, own.id_vehicule)) AS n_vehicles,
    count(*) FILTER (catu IN (1, 2)) AS n_occupants,
    count(*) FILTER (catu IN (1, 2) AND grav = 2) AS nb_tues
FROM paired own
JOIN paired other ON own.num_acc = other.num_acc AND own.id_vehicule IS DISTINCT FROM other.id_vehicule
LEFT JOIN people p ON p.num_acc = own.num_acc AND p.id_vehicule = own.id_vehicule
GROUP BY ALL
