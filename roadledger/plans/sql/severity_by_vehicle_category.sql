SELECT
    catv,
    count(DISTINCT (v.num_acc, v.id_vehicule)) AS n_vehicles,
    count(*) FILTER (catu IN (1, 2)) AS n_occupants,
    count(*) FILTER (catu IN (1, 2) AND grav = 2) AS occupants_killed,
    count(*) FILTER (catu = 3) AS n_pedestrians,
    count(*) FILTER (catu = 3 AND grav = 2) AS pedestrians_killed,
    occupants_killed / nullif(n_occupants, 0) AS occupant_death_share
FROM vehicles v LEFT JOIN people USING (num_acc, id_vehicule)
GROUP BY catv
