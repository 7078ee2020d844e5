SELECT
    num_acc,
    acc_date IS NULL AS bad_date,
    acc_time IS NULL AS bad_time,
    NOT on_map AS bad_position,
    NOT EXISTS (FROM departements d WHERE d.dep = a.dep) AS bad_dep
FROM dated_accidents a
WHERE bad_date OR bad_time OR bad_position OR NOT EXISTS (FROM departements d WHERE d.dep = a.dep)
