SELECT
    num_acc, id_usager, catu, grav,
    CASE WHEN an::BIGINT - an_nais BETWEEN 0 AND 110 THEN (an::BIGINT - an_nais)::INT END AS age,
    dep, lum, atm, catr, vma, catv
FROM people JOIN accidents USING (num_acc) LEFT JOIN locations USING (num_acc) LEFT JOIN vehicles USING (num_acc, id_vehicule)
