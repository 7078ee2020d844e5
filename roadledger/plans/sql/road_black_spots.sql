WITH markers AS (
    SELECT dep, catr, voie, pr::INT AS km, count(*) AS nb_accidents
    FROM accidents JOIN locations USING (num_acc)
    WHERE catr BETWEEN 1 AND 3 AND dep IS NOT NULL AND voie IS NOT NULL AND regexp_full_match(pr, '[0-9]{1,6}')
    GROUP BY ALL
)
SELECT m.*, sum(near.nb_accidents)::BIGINT AS nb_nearby
FROM markers m JOIN markers near USING (dep, catr, voie)
WHERE abs(near.km - m.km) <= 1
GROUP BY ALL
HAVING nb_nearby >= 3
