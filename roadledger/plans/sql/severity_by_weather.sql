-- Going through text rounds the mean's shortest decimal form, as Spark does.
SELECT
    atm,
    count(*) AS nb_victimes,
    round(avg(grav)::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(18, 2)::DOUBLE AS gravite_moyenne,
    count(*) FILTER (grav = 2) AS nb_tues
FROM accidents JOIN people USING (num_acc)
GROUP BY atm
