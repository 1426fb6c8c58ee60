WITH days AS (
    SELECT location_key, date, population, cumulative_persons_vaccinated AS vaccinated,
           unnest([1, 10, 25, 50]) AS target_percent
    FROM vaccinations_rows JOIN demographics_rows USING (location_key)
    WHERE population > 0
)
SELECT location_key, target_percent,
       min(date) FILTER (vaccinated > 0) AS start_date,
       min(date) FILTER (vaccinated * 100 >= target_percent * population) AS reached_date,
       (reached_date - start_date)::INTEGER AS days_needed
FROM days
GROUP BY location_key, target_percent
HAVING start_date IS NOT NULL
