WITH streets AS (
    SELECT com, upper(regexp_replace(trim(regexp_replace(replace(adr, chr(160), ' '), ' +', ' ', 'g'), ' '), '^[0-9]+ ', '')) AS street
    FROM accidents
)
SELECT com, street, count(*) AS nb_accidents, (rank() OVER (PARTITION BY com ORDER BY nb_accidents DESC))::INT AS rang
FROM streets
WHERE com IS NOT NULL AND street <> ''
GROUP BY com, street
