WITH high AS (
    SELECT location_key, date, (sum(new_confirmed) OVER (
               PARTITION BY location_key ORDER BY date
               RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
           ))::BIGINT AS cases_7d
    FROM epidemiology_rows JOIN demographics_rows USING (location_key)
    WHERE population > 0
    QUALIFY cases_7d * 100000 >= 150 * population
),
marked AS (
    SELECT *, lag(date) OVER (PARTITION BY location_key ORDER BY date) AS high_before FROM high
),
runs AS (
    SELECT *, max(date) FILTER (high_before IS DISTINCT FROM date - 1)
              OVER (PARTITION BY location_key ORDER BY date) AS start_date
    FROM marked
)
SELECT location_key, start_date,
       max(date) AS end_date,
       count(*)::INTEGER AS day_count,
       max(cases_7d) AS peak_cases_7d,
       first(date ORDER BY cases_7d DESC, date) AS peak_date
FROM runs
GROUP BY location_key, start_date
