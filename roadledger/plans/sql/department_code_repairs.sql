WITH guessed AS (
    SELECT
        a.dep,
        (SELECT d.dep FROM departements d WHERE d.dep = regexp_replace(upper(trim(a.dep, ' ')), '^([0-9])$', '0\1')) AS by_spelling,
        (SELECT d.dep FROM departements d WHERE d.dep = nullif(regexp_extract(a.com, '^(9[78][0-9]|[0-9][0-9AB])'), '')) AS by_commune
    FROM accidents a ANTI JOIN departements USING (dep)
)
SELECT
    dep,
    coalesce(by_spelling, by_commune) AS repaired_dep,
    CASE WHEN by_spelling IS NOT NULL THEN 'spelling' WHEN by_commune IS NOT NULL THEN 'commune' END AS evidence,
    count(*) AS nb_accidents
FROM guessed
GROUP BY ALL
