WITH ranked AS (
    SELECT
        an, dep,
        count(DISTINCT num_acc) AS nb_accidents,
        count(*) FILTER (grav = 2) AS nb_tues,
        (rank() OVER (PARTITION BY an ORDER BY nb_accidents DESC))::INT AS rang
    FROM accidents JOIN people USING (num_acc)
    WHERE an BETWEEN 2000 AND 2099
    GROUP BY an, dep
)
SELECT r.*, p.rang AS previous_rang, r.nb_accidents - p.nb_accidents AS accident_change
FROM ranked r LEFT JOIN ranked p ON p.an = r.an - 1 AND p.dep IS NOT DISTINCT FROM r.dep
