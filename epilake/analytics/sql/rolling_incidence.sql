SELECT location_key, date,
       (sum(new_confirmed) OVER this_week)::BIGINT AS cases_7d,
       (count(new_confirmed) OVER this_week)::INTEGER AS days_reported,
       (sum(new_confirmed) OVER week_before)::BIGINT AS previous_7d,
       CASE WHEN population > 0 THEN cases_7d * 100000 / population END AS incidence
FROM epidemiology_rows LEFT JOIN demographics_rows USING (location_key)
WINDOW this_week AS (
           PARTITION BY location_key ORDER BY date
           RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
       ),
       week_before AS (
           PARTITION BY location_key ORDER BY date
           RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
       )
