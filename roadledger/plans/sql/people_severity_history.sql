WITH states AS (
    SELECT num_acc, id_usager, NULL::TIMESTAMP AS revised_at, grav FROM people
    UNION ALL
    SELECT num_acc, id_usager, revised_at, CASE WHEN op = 'U' THEN grav END FROM usable_revisions
    QUALIFY row_number() OVER (PARTITION BY num_acc, id_usager, revised_at ORDER BY revision_id DESC) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY grav IS DISTINCT FROM lag(grav) OVER (PARTITION BY num_acc, id_usager ORDER BY revised_at NULLS FIRST)
)
SELECT
    num_acc, id_usager,
    (count(grav) OVER in_order)::INT AS version_no,
    grav,
    revised_at AS valid_from,
    lead(revised_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY num_acc, id_usager ORDER BY revised_at NULLS FIRST)
QUALIFY grav IS NOT NULL
