SELECT location_key, human_development_index, life_expectancy,
       (population_age_60_69 + population_age_70_79 + population_age_80_and_older) / population
           AS older_share
FROM demographics_rows JOIN health_rows USING (location_key)
WHERE population > 0 AND human_development_index + life_expectancy + older_share IS NOT NULL
