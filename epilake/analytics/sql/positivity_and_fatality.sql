WITH days AS (
    SELECT today.*, earlier.new_confirmed AS earlier_cases,
           today.new_confirmed + today.new_tested IS NOT NULL AS tested,
           today.new_deceased + earlier.new_confirmed IS NOT NULL AS followed
    FROM epidemiology_rows AS today
    LEFT JOIN epidemiology_rows AS earlier
           ON earlier.location_key = today.location_key AND earlier.date = today.date - 14
)
SELECT location_key, date_trunc('month', date)::DATE AS month_start,
       CASE WHEN sum(new_tested) FILTER (tested) > 0
            THEN sum(new_confirmed) FILTER (tested) / sum(new_tested) FILTER (tested)
       END AS positivity,
       (count(*) FILTER (tested))::INTEGER AS positivity_days,
       CASE WHEN sum(earlier_cases) FILTER (followed) > 0
            THEN sum(new_deceased) FILTER (followed) / sum(earlier_cases) FILTER (followed)
       END AS fatality,
       (count(*) FILTER (followed))::INTEGER AS fatality_days
FROM days
GROUP BY location_key, month_start
