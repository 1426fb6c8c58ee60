WITH sent AS (
    SELECT * FROM hospitalizations_lines
    QUALIFY row_number() OVER (PARTITION BY location_key, date, delivery ORDER BY line_id DESC) = 1
),
states AS (
    SELECT location_key, date, delivery,
           last_value(COLUMNS('.*_patients$') IGNORE NULLS)
               OVER (PARTITION BY location_key, date ORDER BY delivery) AS '\0'
    FROM sent
),
steps AS (
    SELECT *, state IS DISTINCT FROM
              lag(state, 1, state) OVER (PARTITION BY location_key, date ORDER BY delivery) AS revised
    FROM (SELECT *, [*COLUMNS('.*_patients$')] AS state FROM states)
)
SELECT location_key, date, arg_max(COLUMNS('.*_patients$'), delivery) AS '\0',
       min(delivery) AS first_delivery, max(delivery) AS last_delivery,
       (count(*) FILTER (revised))::INTEGER AS revisions
FROM steps
GROUP BY location_key, date
