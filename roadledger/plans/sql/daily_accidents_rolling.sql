WITH counts AS (
    SELECT dep, acc_date, count(*) AS n FROM dated_accidents WHERE dep IS NOT NULL AND acc_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT dep, unnest((SELECT generate_series(min(acc_date), max(acc_date), INTERVAL 1 DAY) FROM counts))::DATE AS acc_date
    FROM (SELECT DISTINCT dep FROM counts)
)
SELECT
    dep, acc_date,
    coalesce(n, 0) AS nb_accidents,
    (sum(nb_accidents) OVER (PARTITION BY dep ORDER BY acc_date ROWS 6 PRECEDING))::BIGINT AS nb_7_days,
    (sum(nb_accidents) OVER (PARTITION BY dep, year(acc_date) ORDER BY acc_date))::BIGINT AS nb_year_to_date
FROM calendar LEFT JOIN counts USING (dep, acc_date)
