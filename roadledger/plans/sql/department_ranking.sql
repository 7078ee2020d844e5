-- Going through text rounds the rate's shortest decimal form, as Spark does.
SELECT
    dep,
    count(DISTINCT num_acc) AS nb_accidents,
    count(*) FILTER (grav = 2) AS nb_tues,
    (rank() OVER (ORDER BY nb_accidents DESC))::INT AS rang,
    round((nb_tues / nb_accidents * 100)::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(18, 2)::DOUBLE AS taux_mortalite
FROM accidents JOIN people USING (num_acc)
GROUP BY dep
