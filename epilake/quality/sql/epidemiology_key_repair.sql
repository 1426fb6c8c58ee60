WITH spellings AS (
    SELECT location_key, count(*) FILTER (feed = 'demographics') AS known_lines,
           translate(trim(location_key, ' '),
                     'abcdefghijklmnopqrstuvwxyz-', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ_') AS plain
    FROM all_lines GROUP BY location_key
),
repairs AS (
    SELECT wrong.location_key AS sent_as,
           first(known.location_key ORDER BY known.known_lines DESC, known.location_key) AS usual
    FROM spellings AS wrong JOIN spellings AS known USING (plain)
    WHERE wrong.known_lines = 0 AND known.known_lines > 0 AND plain <> ''
    GROUP BY sent_as
),
repaired AS (
    SELECT * REPLACE (coalesce(usual, location_key) AS location_key)
    FROM epidemiology_lines LEFT JOIN repairs ON sent_as = location_key
)
SELECT location_key, date, COLUMNS('^(new|cumulative)_'), sent_as FROM repaired
QUALIFY row_number() OVER (PARTITION BY location_key, date ORDER BY delivery DESC, line_id DESC) = 1
