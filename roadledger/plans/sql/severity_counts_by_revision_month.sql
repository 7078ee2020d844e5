WITH states AS (
    SELECT num_acc, id_usager, NULL::TIMESTAMP AS revised_at, grav FROM people
    UNION ALL
    SELECT num_acc, id_usager, revised_at, CASE WHEN op = 'U' THEN grav END FROM usable_revisions
    QUALIFY row_number() OVER (PARTITION BY num_acc, id_usager, revised_at ORDER BY revision_id DESC) = 1
), changes AS (
    SELECT
        date_trunc('month', revised_at)::DATE AS month,
        grav AS new_grav,
        lag(grav) OVER (PARTITION BY num_acc, id_usager ORDER BY revised_at NULLS FIRST) AS old_grav
    FROM states
    QUALIFY new_grav IS DISTINCT FROM old_grav
)
SELECT
    grav, month,
    count(*) FILTER (grav = new_grav) AS gained,
    count(*) FILTER (grav = old_grav) AS lost,
    (sum(gained - lost) OVER (PARTITION BY grav ORDER BY month NULLS FIRST))::BIGINT AS n_people
FROM (SELECT *, unnest([new_grav, old_grav]) AS grav FROM changes)
WHERE grav IS NOT NULL
GROUP BY grav, month
