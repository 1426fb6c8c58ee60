SELECT line_id, location_key, date,
       CASE WHEN regexp_full_match(COLUMNS('.*_confirmed'), '-?[0-9]{1,12}([.]0)?')
            THEN COLUMNS('.*_confirmed')::DOUBLE::BIGINT END AS '\0'
FROM epidemiology
WHERE date >= landed_at::DATE - 1
