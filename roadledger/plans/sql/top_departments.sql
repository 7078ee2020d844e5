SELECT (row_number() OVER (ORDER BY rang, dep NULLS FIRST))::INT AS row_no, *
FROM (
    SELECT
        dep,
        count(DISTINCT num_acc) AS nb_accidents,
        count(*) FILTER (grav = 2) AS nb_tues,
        (rank() OVER (ORDER BY nb_accidents DESC))::INT AS rang
    FROM accidents JOIN people USING (num_acc)
    GROUP BY dep
)
QUALIFY row_no <= 15
