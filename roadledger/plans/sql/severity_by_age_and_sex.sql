SELECT
    CASE WHEN an::BIGINT - an_nais BETWEEN 0 AND 110 THEN ((an::BIGINT - an_nais) // 10 * 10)::INT END AS age_band,
    sexe, catu,
    count(*) FILTER (grav = 1) AS nb_indemnes,
    count(*) FILTER (grav = 2) AS nb_tues,
    count(*) FILTER (grav = 3) AS nb_hospitalises,
    count(*) FILTER (grav = 4) AS nb_legers
FROM accidents JOIN people USING (num_acc)
GROUP BY ALL
