SELECT *, TRY_CAST(regexp_extract(hrmn, '^[\s\v]*([+-]?[0-9]+)[\s\v]*(:|$)', 1) AS INT) AS heure FROM accidents
