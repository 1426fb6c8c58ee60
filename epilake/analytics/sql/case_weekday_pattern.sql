WITH days AS (
    SELECT *, date_trunc('week', date) AS monday FROM epidemiology_rows WHERE new_confirmed >= 0
),
full_weeks AS (
    SELECT location_key, monday, sum(new_confirmed) AS cases FROM days
    GROUP BY location_key, monday HAVING count(*) = 7
)
SELECT location_key, isodow(date)::INTEGER AS weekday,
       count(*)::INTEGER AS week_count,
       7 * sum(new_confirmed) / nullif(sum(cases), 0) AS factor
FROM days JOIN full_weeks USING (location_key, monday)
GROUP BY location_key, weekday
HAVING count(*) >= 4
