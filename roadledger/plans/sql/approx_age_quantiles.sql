SELECT
    grav, catu, count(*) AS n_people,
    quantile_disc(age, 0.1)::INT AS age_p10,
    quantile_disc(age, 0.5)::INT AS age_p50,
    quantile_disc(age, 0.9)::INT AS age_p90
FROM (SELECT grav, catu, an::BIGINT - an_nais AS age FROM accidents JOIN people USING (num_acc))
WHERE age BETWEEN 0 AND 110
GROUP BY grav, catu
