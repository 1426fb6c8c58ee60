WITH RECURSIVE locations AS (
    SELECT location_key FROM demographics_rows UNION SELECT location_key FROM health_rows
),
ancestors AS (
    SELECT location_key, location_key AS source_key, 0 AS levels_up FROM locations
    UNION ALL
    SELECT location_key, regexp_extract(source_key, '(?s)^(.*)_', 1) AS parent, levels_up + 1
    FROM ancestors WHERE parent <> ''
),
known AS (
    SELECT location_key AS source_key, measure, amount FROM health_rows
    UNPIVOT (amount FOR measure IN (COLUMNS(* EXCLUDE (location_key))))
),
nearest AS (
    SELECT * FROM ancestors JOIN known USING (source_key)
    QUALIFY row_number() OVER (PARTITION BY location_key, measure ORDER BY levels_up) = 1
),
wanted AS (
    SELECT location_key,
           unnest((SELECT list(column_name) FROM declared_measures WHERE feed = 'health')) AS measure
    FROM locations
)
SELECT location_key, measure, amount, source_key, levels_up
FROM wanted LEFT JOIN nearest USING (location_key, measure)
