SELECT catr, lum, count(*) AS nb_tues
FROM accidents JOIN locations USING (num_acc) JOIN vehicles USING (num_acc) JOIN people USING (num_acc)
WHERE grav = 2
GROUP BY catr, lum
