SELECT
    num_acc,
    row_number() OVER (ORDER BY an NULLS FIRST, mois, jour, hrmn NULLS FIRST, num_acc) AS row_no,
    an, mois, jour, hrmn, dep
FROM accidents
