WITH fatal AS (
    SELECT CASE WHEN COLUMNS('^(agg|atm|catr|col|inter|lum|plan|surf)$') > 0 THEN COLUMNS('^(agg|atm|catr|col|inter|lum|plan|surf)$') END
    FROM accidents JOIN deaths USING (num_acc) LEFT JOIN locations USING (num_acc)
), combinations AS (
    SELECT
        list_sort(list_filter([
            'agg=' || agg, 'atm=' || atm, 'catr=' || catr, 'col=' || col,
            'inter=' || inter, 'lum=' || lum, 'plan=' || plan, 'surf=' || surf
        ], lambda item: item IS NOT NULL)) AS items,
        8 - bit_count(GROUPING(agg, atm, catr, col, inter, lum, plan, surf)) AS n_grouped,
        count(*) AS nb_accidents
    FROM fatal
    GROUP BY CUBE (agg, atm, catr, col, inter, lum, plan, surf)
)
SELECT
    array_to_string(items, ',') AS circumstances,
    len(items)::INT AS n_items,
    nb_accidents,
    nb_accidents / (SELECT count(*) FROM fatal) AS support
FROM combinations
WHERE len(items) = n_grouped AND n_grouped > 0 AND 20 * nb_accidents >= (SELECT count(*) FROM fatal)
