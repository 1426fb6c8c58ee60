WITH compared AS (
    SELECT location_key, date, new_confirmed,
           CASE WHEN count(new_confirmed) OVER recent >= 7
                THEN median(new_confirmed) OVER recent END AS baseline
    FROM epidemiology_rows
    WINDOW recent AS (
        PARTITION BY location_key ORDER BY date
        RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT location_key, date,
       CASE WHEN new_confirmed < 0 THEN 'correction' ELSE 'spike' END AS kind,
       new_confirmed, baseline
FROM compared
WHERE new_confirmed < 0 OR (new_confirmed >= 20 AND new_confirmed > 5 * baseline)
