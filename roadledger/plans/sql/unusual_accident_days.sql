WITH counts AS (
    SELECT dep, acc_date, count(*) AS n FROM dated_accidents WHERE dep IS NOT NULL AND acc_date IS NOT NULL GROUP BY ALL
)
SELECT c.dep, c.acc_date, c.n AS nb_accidents, coalesce(sum(earlier.n), 0) / 8 AS baseline
FROM (SELECT *, unnest(range(7, 57, 7))::INT AS days_back FROM counts) c
LEFT JOIN counts earlier ON earlier.dep = c.dep AND earlier.acc_date = c.acc_date - c.days_back
WHERE c.n >= 3 AND c.acc_date >= (SELECT min(acc_date) + 56 FROM counts)
GROUP BY c.dep, c.acc_date, c.n
HAVING c.n > baseline + 3 * sqrt(baseline)
