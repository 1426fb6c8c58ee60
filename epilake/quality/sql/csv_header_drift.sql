WITH files AS (SELECT * FROM csv_files WHERE feed IN (SELECT feed FROM declared_columns)),
sent AS (
    SELECT file_id, unnest(string_split(lines[1], ',')) AS column_name FROM files WHERE lines[1] <> ''
),
declared AS (SELECT file_id, column_name FROM files JOIN declared_columns USING (feed)),
problems AS (
    SELECT *, 'missing' AS problem FROM (FROM declared EXCEPT FROM sent)
    UNION ALL
    SELECT *, 'unexpected' FROM (FROM sent EXCEPT FROM declared)
    UNION ALL
    SELECT file_id, column_name, 'repeated' FROM sent GROUP BY file_id, column_name HAVING count(*) > 1
)
SELECT file_id, column_name, problem, feed, file_name,
       problem = 'missing' AND column_name IN ('date', 'location_key') AS blocks_load
FROM problems JOIN files USING (file_id)
