SELECT dep, mois, count(*) AS nb_victimes, count(*) FILTER (grav = 2) AS nb_tues
FROM accidents JOIN people USING (num_acc)
GROUP BY dep, mois
