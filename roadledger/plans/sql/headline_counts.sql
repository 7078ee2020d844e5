SELECT count(*) FILTER (grav = 2) AS nb_tues, count(*) FILTER (atm = 1) AS nb_atm_normale
FROM accidents JOIN people USING (num_acc)
