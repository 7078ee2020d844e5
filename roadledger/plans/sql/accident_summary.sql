SELECT
    num_acc, dep, catr,
    (SELECT count(*) FROM vehicles v WHERE v.num_acc = a.num_acc) AS n_vehicles,
    count(grav) AS nb_victimes,
    count(*) FILTER (grav = 2) AS nb_tues,
    count(*) FILTER (grav = 3) AS nb_hospitalises,
    arg_min(grav, list_position([2, 3, 4, 1], grav)) AS worst_grav
FROM accidents a LEFT JOIN locations USING (num_acc) LEFT JOIN people USING (num_acc)
GROUP BY num_acc, dep, catr
