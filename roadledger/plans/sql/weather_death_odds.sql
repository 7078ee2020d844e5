WITH weathers AS (
    SELECT atm, count(*) FILTER (grav = 2) AS a, count(*) FILTER (grav <> 2) AS b
    FROM accidents JOIN people USING (num_acc) GROUP BY atm
), compared AS (
    SELECT *, (SELECT a FROM weathers WHERE atm = 1) AS c, (SELECT b FROM weathers WHERE atm = 1) AS d FROM weathers
)
SELECT
    atm, a AS nb_tues, b AS nb_survivants,
    CASE WHEN a > 0 AND b > 0 AND c > 0 AND d > 0 THEN (a / b) / (c / d) END AS odds_ratio,
    odds_ratio * exp(-1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ci_low,
    odds_ratio * exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ci_high
FROM compared
WHERE atm > 1
