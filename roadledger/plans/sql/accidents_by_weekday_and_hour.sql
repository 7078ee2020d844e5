WITH timed AS (
    SELECT num_acc, acc_date, TRY_CAST(regexp_extract(hrmn, '^ *([0-9]{1,2}) *(:|$)', 1) AS INT) AS written FROM dated_accidents
)
SELECT
    isodow(acc_date)::INT AS weekday,
    CASE WHEN written <= 23 THEN written END AS heure,
    count(*) AS nb_accidents,
    coalesce(sum(n_killed), 0)::BIGINT AS nb_tues
FROM timed LEFT JOIN deaths USING (num_acc)
GROUP BY ALL
