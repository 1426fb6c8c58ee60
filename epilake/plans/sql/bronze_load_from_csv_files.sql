WITH winners AS (
    SELECT file_id, line_no FROM csv_checked_lines
    WHERE feed = 'epidemiology' AND reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_key, date ORDER BY delivery DESC, file_id DESC, line_no DESC
    ) = 1
),
incoming AS (
    SELECT * FROM (
        SELECT location_key, date, column_name, amount::BIGINT AS amount
        FROM csv_measures JOIN winners USING (file_id, line_no)
    ) PIVOT (max(amount) FOR column_name IN (
        'new_confirmed', 'new_deceased', 'new_recovered', 'new_tested',
        'cumulative_confirmed', 'cumulative_deceased', 'cumulative_recovered', 'cumulative_tested'
    ))
)
SELECT * FROM epidemiology_rows ANTI JOIN incoming USING (location_key, date)
UNION ALL
SELECT * FROM incoming
