WITH counted AS (
    SELECT num_acc, count(*) AS n_vehicles, count(*) FILTER (obsm = 1) AS n_hit_pedestrian FROM vehicles GROUP BY num_acc
), judged AS (
    SELECT
        num_acc,
        coalesce((col IN (1, 2, 3) AND n_vehicles < 2) OR (col IN (4, 5) AND n_vehicles < 3), false) AS too_few_vehicles,
        num_acc IN (SELECT num_acc FROM people) AND num_acc NOT IN (SELECT num_acc FROM people WHERE grav <> 1) AS nobody_hurt,
        coalesce(n_hit_pedestrian = 0, false) AND num_acc IN (SELECT num_acc FROM people WHERE catu = 3) AS unstruck_pedestrian,
        num_acc IN (
            SELECT num_acc FROM people WHERE catu = 1 GROUP BY num_acc, id_vehicule HAVING count(id_vehicule) > 1
        ) AS shared_wheel
    FROM accidents LEFT JOIN counted USING (num_acc)
)
SELECT * FROM judged WHERE too_few_vehicles OR nobody_hurt OR unstruck_pedestrian OR shared_wheel
