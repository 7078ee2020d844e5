WITH judged AS (
    SELECT 'caract' AS table_name, num_acc, NULL::VARCHAR AS child_id,
        CASE
            WHEN num_acc IS NULL THEN 'null_key'
            WHEN mois IS NULL OR mois NOT BETWEEN 1 AND 12 THEN 'bad_month'
            WHEN jour IS NULL OR jour NOT BETWEEN 1 AND 31 THEN 'bad_day'
            ELSE 'duplicate'
        END AS reason
    FROM caract
    UNION ALL
    SELECT 'lieux', num_acc, NULL, if(num_acc IS NULL, 'null_key', 'duplicate') FROM lieux
    UNION ALL
    SELECT 'vehicules', num_acc, id_vehicule, if(num_acc IS NULL, 'null_key', 'duplicate') FROM vehicules
    UNION ALL
    SELECT 'usagers', num_acc, id_usager,
        CASE WHEN num_acc IS NULL THEN 'null_key' WHEN grav BETWEEN 1 AND 4 THEN 'duplicate' ELSE 'bad_severity' END
    FROM usagers
)
SELECT table_name, num_acc, child_id, reason, count(*) - (reason = 'duplicate')::INT AS n_rows
FROM judged GROUP BY table_name, num_acc, child_id, reason HAVING n_rows > 0
