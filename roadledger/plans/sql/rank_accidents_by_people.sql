SELECT
    num_acc,
    count(*) AS nb_victimes,
    count(*) FILTER (grav = 2) AS nb_tues,
    rank() OVER (ORDER BY nb_victimes DESC) AS rang
FROM people
GROUP BY num_acc
