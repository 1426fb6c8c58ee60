SELECT now.date,
       count(*) FILTER (earlier.date IS NULL) AS inserted,
       count(*) FILTER (earlier.date IS NOT NULL AND now IS DISTINCT FROM earlier) AS changed,
       count(*) FILTER (now IS NOT DISTINCT FROM earlier) AS same,
       sum(now.new_hospitalized_patients)::BIGINT AS admissions
FROM hospitalizations_rows AS now
LEFT JOIN hospitalizations_history AS earlier
       ON earlier.location_key = now.location_key AND earlier.date = now.date
GROUP BY now.date
