SELECT *, count(*) OVER (PARTITION BY num_acc) AS n_rows
FROM lieux
WHERE num_acc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY num_acc
    ORDER BY vma DESC NULLS LAST, catr, voie, v1, v2, circ, nbv, vosp, prof, pr, pr1, plan, lartpc, larrout, surf, infra, situ
) = 1
