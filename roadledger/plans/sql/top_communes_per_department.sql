SELECT
    dep,
    (row_number() OVER (PARTITION BY dep ORDER BY count(*) DESC, com))::INT AS row_no,
    com,
    count(*) AS nb_graves,
    nb_graves / sum(nb_graves) OVER (PARTITION BY dep) AS dep_share
FROM accidents JOIN people USING (num_acc)
WHERE grav IN (2, 3) AND dep IS NOT NULL AND com IS NOT NULL
GROUP BY dep, com
QUALIFY row_no <= 5
