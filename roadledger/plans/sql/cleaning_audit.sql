WITH counts (table_name, raw_rows, null_key_rows, valid_rows, clean_rows) AS (
    SELECT 'caract', count(*), count(*) - count(num_acc), (SELECT count(*) FROM valid_accidents), (SELECT count(*) FROM accidents)
    FROM caract
    UNION ALL
    SELECT 'lieux', count(*), count(*) - count(num_acc), count(num_acc), (SELECT count(*) FROM locations) FROM lieux
    UNION ALL
    SELECT 'vehicules', count(*), count(*) - count(num_acc), count(num_acc), (SELECT count(*) FROM vehicles) FROM vehicules
    UNION ALL
    SELECT 'usagers', count(*), count(*) - count(num_acc), (SELECT count(*) FROM valid_people), (SELECT count(*) FROM people)
    FROM usagers
)
SELECT
    table_name, raw_rows, null_key_rows,
    raw_rows - null_key_rows - valid_rows AS invalid_rows,
    valid_rows - clean_rows AS duplicate_rows,
    clean_rows,
    raw_rows - clean_rows AS dropped_rows
FROM counts
