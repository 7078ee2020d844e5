SELECT
    p.grav AS grav_before,
    CASE WHEN r.op IS NULL THEN p.grav WHEN r.op = 'U' THEN r.grav END AS grav_after,
    count(*) AS n_people
FROM people p FULL JOIN latest_revisions r ON p.num_acc = r.num_acc AND p.id_usager IS NOT DISTINCT FROM r.id_usager
GROUP BY ALL
