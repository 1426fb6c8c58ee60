WITH past AS (
    SELECT *, [*COLUMNS('_patients$')] AS measures FROM hospitalizations_lines
    WHERE landed_at < TIMESTAMP '2021-04-13 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY location_key, date ORDER BY delivery DESC, line_id DESC) = 1
),
present AS (
    SELECT location_key, date, [*COLUMNS('_patients$')] AS measures FROM hospitalizations_rows
)
SELECT location_key, date, delivery, COLUMNS('_patients$'),
       past.measures IS DISTINCT FROM present.measures AS revised_later
FROM past JOIN present USING (location_key, date)
