WITH per_delivery AS (
    SELECT *, [*COLUMNS('^(new|cumulative)_')] AS counters FROM epidemiology_lines
    QUALIFY row_number() OVER (PARTITION BY location_key, date, delivery ORDER BY line_id DESC) = 1
),
compared AS (
    SELECT *, lag(counters) OVER (PARTITION BY location_key, date ORDER BY delivery) AS earlier,
           len([i FOR i IN range(1, 9) IF counters[i] IS DISTINCT FROM earlier[i]]) AS differing
    FROM per_delivery
)
SELECT location_key, date, delivery,
       CASE WHEN earlier IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       CASE WHEN earlier IS NOT NULL THEN differing::INTEGER END AS changed_counters,
       earlier[1] AS previous_new_confirmed,
       COLUMNS('^(new|cumulative)_')
FROM compared
WHERE earlier IS NULL OR differing > 0
