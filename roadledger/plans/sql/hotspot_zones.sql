WITH RECURSIVE cells AS (
    SELECT floor(lat::DOUBLE * 100)::INT AS cell_y, floor(lon::DOUBLE * 100)::INT AS cell_x, count(*) AS nb_accidents
    FROM dated_accidents WHERE on_map GROUP BY ALL
), dense AS (
    SELECT *, row_number() OVER (ORDER BY cell_y, cell_x) AS id FROM cells
    WHERE nb_accidents * (SELECT count(*) FROM cells) >= 2 * (SELECT sum(nb_accidents) FROM cells)
), touching AS (
    SELECT a.id, b.id AS other FROM dense a JOIN dense b
        ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1 AND b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1
), reached (id, origin) AS (
    SELECT id, id FROM dense
    UNION
    SELECT other, origin FROM reached JOIN touching USING (id) WHERE origin < other
)
SELECT
    d.cell_y, d.cell_x, d.nb_accidents, z.cell_y AS zone_y, z.cell_x AS zone_x,
    (sum(d.nb_accidents) OVER (PARTITION BY z.id))::BIGINT AS zone_accidents
FROM dense d JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id) JOIN dense z ON z.id = origin
