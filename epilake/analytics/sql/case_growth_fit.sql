SELECT location_key, date_trunc('month', date)::DATE AS month_start,
       count(*)::INTEGER AS day_count,
       exp(regr_slope(ln(new_confirmed), day(date) - 1)) AS daily_factor,
       exp(regr_intercept(ln(new_confirmed), day(date) - 1)) AS start_cases
FROM epidemiology_rows
WHERE new_confirmed > 0
GROUP BY location_key, month_start
HAVING count(*) >= 10
