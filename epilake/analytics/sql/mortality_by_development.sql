WITH banded AS (
    SELECT (len(string_split(location_key, '_')) - 1)::INTEGER AS depth,
           CASE WHEN human_development_index IS NULL THEN 'unknown'
                WHEN human_development_index < 0.55 THEN 'low'
                WHEN human_development_index < 0.7 THEN 'medium'
                WHEN human_development_index < 0.8 THEN 'high'
                ELSE 'very_high' END AS development,
           CASE WHEN life_expectancy IS NULL THEN 'unknown'
                WHEN life_expectancy < 70 THEN 'under_70'
                WHEN life_expectancy < 80 THEN 'under_80'
                ELSE '80_plus' END AS life,
           died, population AS people
    FROM (SELECT location_key, sum(new_deceased) AS died FROM epidemiology_rows GROUP BY location_key)
    JOIN demographics_rows USING (location_key)
    LEFT JOIN health_rows USING (location_key)
    WHERE died IS NOT NULL AND population > 0
)
SELECT depth, coalesce(development, 'all') AS hdi_band, coalesce(life, 'all') AS life_band,
       count(*) AS locations,
       sum(died)::BIGINT AS deaths,
       sum(people) AS population,
       deaths * 100000 / population AS deaths_per_100k
FROM banded
GROUP BY depth, CUBE (development, life)
