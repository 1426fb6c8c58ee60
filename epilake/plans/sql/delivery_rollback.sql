WITH
epidemiology_left AS (
    SELECT * EXCLUDE (line_id, delivery, landed_at) FROM epidemiology_lines WHERE delivery <> 5
    QUALIFY row_number() OVER (PARTITION BY location_key, date ORDER BY delivery DESC, line_id DESC) = 1
),
hospitalizations_left AS (
    SELECT * EXCLUDE (line_id, delivery, landed_at) FROM hospitalizations_lines WHERE delivery <> 5
    QUALIFY row_number() OVER (PARTITION BY location_key, date ORDER BY delivery DESC, line_id DESC) = 1
),
mobility_left AS (
    SELECT * EXCLUDE (line_id, delivery, landed_at) FROM mobility_lines WHERE delivery <> 5
    QUALIFY row_number() OVER (PARTITION BY location_key, date ORDER BY delivery DESC, line_id DESC) = 1
),
vaccinations_left AS (
    SELECT * EXCLUDE (line_id, delivery, landed_at) FROM vaccinations_lines WHERE delivery <> 5
    QUALIFY row_number() OVER (PARTITION BY location_key, date ORDER BY delivery DESC, line_id DESC) = 1
),
rebuilt AS (
    SELECT * FROM epidemiology_left
    LEFT JOIN hospitalizations_left USING (location_key, date)
    LEFT JOIN mobility_left USING (location_key, date)
    LEFT JOIN vaccinations_left USING (location_key, date)
)
SELECT earlier.location_key, earlier.date,
       CASE WHEN rebuilt.date IS NULL THEN 'deleted' ELSE 'restored' END AS change_type,
       rebuilt.* EXCLUDE (location_key, date)
FROM silver_rows AS earlier
LEFT JOIN rebuilt ON rebuilt.location_key = earlier.location_key AND rebuilt.date = earlier.date
WHERE rebuilt IS DISTINCT FROM earlier
