WITH days AS (
    SELECT * FROM epidemiology_lines WHERE date <= landed_at::DATE
    QUALIFY row_number() OVER (PARTITION BY location_key, date ORDER BY delivery DESC, line_id DESC) = 1
)
SELECT location_key,
       max(date) AS last_date,
       max(date) FILTER (days.cumulative_confirmed IS NOT NULL) AS confirmed_date,
       arg_max(COLUMNS('^(new|cumulative)_.*'), date) AS '\0'
FROM days
GROUP BY location_key
