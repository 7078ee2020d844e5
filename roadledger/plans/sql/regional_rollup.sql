WITH areas AS (
    SELECT dep, population, 'dep' AS geo_level, dep AS area FROM departements
    UNION ALL SELECT dep, population, 'region', region FROM departements
    UNION ALL SELECT dep, population, 'all', NULL FROM departements
), yearly AS (
    SELECT an, geo_level, area, count(*) AS nb_accidents, coalesce(sum(n_killed), 0)::BIGINT AS nb_tues
    FROM accidents JOIN areas USING (dep) LEFT JOIN deaths USING (num_acc)
    GROUP BY ALL
), populated AS (
    SELECT y.*, (
        SELECT sum(population)::BIGINT FROM areas a WHERE a.geo_level = y.geo_level AND a.area IS NOT DISTINCT FROM y.area
    ) AS population
    FROM yearly y
)
SELECT *, CASE WHEN population > 0 THEN nb_tues * 1e6 / population END AS tues_per_million FROM populated
