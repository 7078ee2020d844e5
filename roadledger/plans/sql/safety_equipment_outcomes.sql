WITH equipped AS (
    SELECT DISTINCT num_acc, id_usager, catu, grav, equipment
    FROM (SELECT *, unnest([secu1, secu2, secu3]) AS equipment FROM people) WHERE equipment > 0
    UNION ALL
    SELECT num_acc, id_usager, catu, grav, CASE WHEN 0 IN (secu1, secu2, secu3) THEN 0 END
    FROM people WHERE coalesce(greatest(secu1, secu2, secu3), 0) <= 0
)
SELECT
    catu, equipment,
    count(*) AS nb_victimes,
    count(*) FILTER (grav = 2) AS nb_tues,
    count(*) FILTER (grav = 3) AS nb_hospitalises,
    (nb_tues + nb_hospitalises) / nb_victimes AS severe_share
FROM equipped
WHERE catu IN (1, 2)
GROUP BY catu, equipment
