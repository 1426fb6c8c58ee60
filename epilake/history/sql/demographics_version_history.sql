WITH per_delivery AS (
    SELECT *, [*COLUMNS('^(population|human)')] AS measures FROM demographics_lines
    QUALIFY row_number() OVER (PARTITION BY location_key, delivery ORDER BY line_id DESC) = 1
),
versions AS (
    SELECT * FROM per_delivery
    QUALIFY measures IS DISTINCT FROM lag(measures) OVER (PARTITION BY location_key ORDER BY delivery)
)
SELECT location_key,
       (row_number() OVER in_order)::INTEGER AS version_no,
       delivery AS valid_from,
       lead(delivery) OVER in_order AS valid_to,
       COLUMNS('^(population|human)')
FROM versions
WINDOW in_order AS (PARTITION BY location_key ORDER BY delivery)
