SELECT catr, lum, count(*) AS nb_tues, count(DISTINCT num_acc) AS nb_accidents
FROM accidents JOIN locations USING (num_acc) JOIN people USING (num_acc)
WHERE grav = 2
GROUP BY catr, lum
