WITH pairs AS (
    SELECT location_key, date,
           bool_or(feed = 'hospitalizations') AS in_hospitalizations,
           bool_or(feed = 'mobility') AS in_mobility,
           bool_or(feed = 'vaccinations') AS in_vaccinations
    FROM keyed_lines GROUP BY location_key, date HAVING bool_or(feed = 'epidemiology')
)
SELECT split_part(location_key, '_', 1) AS country,
       date_trunc('month', date)::DATE AS month_start,
       count(*) AS row_count,
       count(DISTINCT location_key) AS locations,
       count(*) FILTER (in_hospitalizations) AS with_hospitalizations,
       count(*) FILTER (in_mobility) AS with_mobility,
       count(*) FILTER (in_vaccinations) AS with_vaccinations,
       count(*) FILTER (in_hospitalizations AND in_mobility AND in_vaccinations) AS with_all,
       count(*) FILTER (NOT (in_hospitalizations OR in_mobility OR in_vaccinations)) AS with_none
FROM pairs
GROUP BY country, month_start
