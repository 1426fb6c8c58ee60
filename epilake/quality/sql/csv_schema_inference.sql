WITH named AS (
    SELECT *, unnest(list_distinct(header)) AS column_name FROM csv_lines
    WHERE len(fields) = len(header)
),
cells AS (SELECT *, fields[list_position(header, column_name)] AS cell FROM named),
per_file AS (
    SELECT file_id, feed, column_name,
           CASE WHEN bool_and(regexp_full_match(cell, '-?[0-9]{1,18}')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '(-?[0-9]+([.][0-9]+)?)?')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(*) FILTER (cell = '') AS empty_fields
    FROM cells GROUP BY file_id, feed, column_name
)
SELECT feed, column_name, inferred_type,
       count(*) AS file_count, sum(empty_fields)::BIGINT AS empty_fields
FROM per_file
GROUP BY feed, column_name, inferred_type
