SELECT location_key, life_expectancy AS reported
FROM demographics_rows FULL JOIN health_rows USING (location_key)
