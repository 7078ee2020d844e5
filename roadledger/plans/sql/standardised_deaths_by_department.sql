WITH rated AS (
    SELECT dep, coalesce(n_killed, 0) AS killed, avg(killed) OVER (PARTITION BY catr, agg) AS rate
    FROM accidents JOIN locations USING (num_acc) LEFT JOIN deaths USING (num_acc)
)
SELECT
    dep,
    count(*) AS nb_accidents,
    sum(killed)::BIGINT AS nb_tues,
    sum(rate) AS expected_tues,
    nb_tues / nullif(expected_tues, 0) AS death_ratio
FROM rated
GROUP BY dep
