SELECT
    catr,
    CASE WHEN vma BETWEEN 10 AND 130 THEN vma END AS speed_limit,
    count(*) AS nb_accidents,
    count(n_killed) AS nb_mortels,
    coalesce(sum(n_killed), 0)::BIGINT AS nb_tues,
    100 * nb_tues / nb_accidents AS deaths_per_100
FROM accidents JOIN locations USING (num_acc) LEFT JOIN deaths USING (num_acc)
GROUP BY catr, speed_limit
