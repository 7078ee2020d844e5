-- The least valid row per key. DuckDB sorts nulls last and compares text by code point.
WITH valid_accidents AS (
    SELECT * FROM caract WHERE num_acc IS NOT NULL AND mois BETWEEN 1 AND 12 AND jour BETWEEN 1 AND 31
), valid_people AS (
    SELECT * FROM usagers WHERE num_acc IS NOT NULL AND grav BETWEEN 1 AND 4
), accidents AS (
    SELECT * FROM valid_accidents
    QUALIFY row_number() OVER (
        PARTITION BY num_acc ORDER BY jour, mois, an, hrmn, lum, dep, com, agg, inter, atm, col, adr, lat, lon
    ) = 1
), locations AS (
    SELECT * FROM lieux WHERE num_acc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY num_acc
        ORDER BY catr, voie, v1, v2, circ, nbv, vosp, prof, pr, pr1, plan, lartpc, larrout, surf, infra, situ, vma
    ) = 1
), vehicles AS (
    SELECT * FROM vehicules WHERE num_acc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY num_acc, id_vehicule ORDER BY num_veh, senc, catv, obs, obsm, choc, manv, motor, occutc
    ) = 1
), people AS (
    SELECT * FROM valid_people
    QUALIFY row_number() OVER (
        PARTITION BY num_acc, id_usager
        ORDER BY id_vehicule, num_veh, place, catu, grav, sexe, an_nais, trajet, secu1, secu2, secu3, locp, actp, etatp
    ) = 1
), usable_revisions AS (
    SELECT * FROM usagers_revisions
    WHERE num_acc IS NOT NULL AND revised_at IS NOT NULL AND (op = 'D' OR (op = 'U' AND grav BETWEEN 1 AND 4))
), latest_revisions AS (
    SELECT * FROM usable_revisions
    QUALIFY row_number() OVER (PARTITION BY num_acc, id_usager ORDER BY revised_at DESC, revision_id DESC) = 1
), deaths AS (
    SELECT num_acc, count(*) AS n_killed FROM people WHERE grav = 2 GROUP BY num_acc
), dated_accidents AS (
    SELECT
        *,
        CASE WHEN an BETWEEN 2000 AND 2099 THEN TRY_CAST(an || '-' || mois || '-' || jour AS DATE) END AS acc_date,
        CASE WHEN regexp_full_match(hrmn, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN TRY_CAST(hrmn || ':00' AS TIME) END AS acc_time,
        coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0), false) AS on_map
    FROM accidents
), close_accidents AS (
    WITH placed AS (
        SELECT num_acc, lat::DOUBLE AS lat, lon::DOUBLE AS lon, epoch(acc_date + acc_time)::BIGINT // 60 AS minute_no
        FROM dated_accidents WHERE on_map AND acc_date IS NOT NULL AND acc_time IS NOT NULL
    )
    SELECT
        a.num_acc,
        b.num_acc AS other_num_acc,
        abs(a.minute_no - b.minute_no)::INT AS minutes_apart,
        2 * 6371000 * asin(sqrt(least(1,
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        ))) AS metres_apart
    FROM (SELECT *, unnest(range(minute_no - 10, minute_no + 11)) AS nearby_minute FROM placed) a
    JOIN placed b ON b.minute_no = a.nearby_minute
    WHERE a.num_acc < b.num_acc AND metres_apart <= 100
)
