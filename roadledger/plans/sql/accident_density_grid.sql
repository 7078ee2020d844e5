WITH cells AS (
    SELECT
        floor(lat::DOUBLE * 100)::INT AS cell_y, floor(lon::DOUBLE * 100)::INT AS cell_x,
        count(*) AS nb_accidents, coalesce(sum(n_killed), 0)::BIGINT AS nb_tues
    FROM dated_accidents LEFT JOIN deaths USING (num_acc) WHERE on_map GROUP BY ALL
)
SELECT c.*, sum(near.nb_accidents)::BIGINT AS nb_around
FROM cells c JOIN cells near
    ON near.cell_y BETWEEN c.cell_y - 1 AND c.cell_y + 1 AND near.cell_x BETWEEN c.cell_x - 1 AND c.cell_x + 1
GROUP BY ALL
