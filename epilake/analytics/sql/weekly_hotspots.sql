WITH weeks AS (
    SELECT split_part(location_key, '_', 1) AS country,
           date_trunc('week', date)::DATE AS week_start,
           location_key,
           sum(new_confirmed)::BIGINT AS cases,
           cases * 100000 / population AS incidence
    FROM epidemiology_rows JOIN demographics_rows USING (location_key)
    WHERE contains(location_key, '_') AND population > 0 AND new_confirmed IS NOT NULL
    GROUP BY location_key, week_start, population
)
SELECT country, week_start,
       (row_number() OVER (
           PARTITION BY country, week_start ORDER BY incidence DESC, location_key
       ))::INTEGER AS place,
       location_key, cases, incidence
FROM weeks
QUALIFY place <= 10
