-- <feed>_lines are the lines with a key, typed; <feed>_rows are the newest of them per key.
WITH
epidemiology_lines AS (
    SELECT line_id, delivery, landed_at, location_key, date,
           CASE WHEN regexp_full_match(COLUMNS('^(new|cumulative)_.*'), '-?[0-9]{1,12}([.]0)?')
                THEN COLUMNS('^(new|cumulative)_.*')::DOUBLE::BIGINT END AS '\0'
    FROM epidemiology WHERE location_key <> '' AND date IS NOT NULL
),
hospitalizations_lines AS (
    SELECT line_id, delivery, landed_at, location_key, date, COLUMNS('_patients$')
    FROM hospitalizations WHERE location_key <> '' AND date IS NOT NULL
),
mobility_lines AS (
    SELECT line_id, delivery, landed_at, location_key, date,
           CASE WHEN isfinite(COLUMNS('^mobility_.*')) THEN COLUMNS('^mobility_.*') END AS '\0'
    FROM mobility WHERE location_key <> '' AND date IS NOT NULL
),
vaccinations_lines AS (
    SELECT line_id, delivery, landed_at, location_key, date,
           CASE WHEN isfinite(COLUMNS('.*_vaccin.*')) THEN COLUMNS('.*_vaccin.*') END AS '\0'
    FROM vaccinations WHERE location_key <> '' AND date IS NOT NULL
),
demographics_lines AS (
    SELECT line_id, delivery, landed_at, location_key,
           CASE WHEN isfinite(COLUMNS('^(population|human).*'))
                THEN COLUMNS('^(population|human).*') END AS '\0'
    FROM demographics WHERE location_key <> ''
),
health_lines AS (
    SELECT line_id, delivery, landed_at, location_key,
           CASE WHEN isfinite(COLUMNS('.*_(expectancy|prevalence|rate|1000|usd)$'))
                THEN COLUMNS('.*_(expectancy|prevalence|rate|1000|usd)$') END AS '\0'
    FROM health WHERE location_key <> ''
),
epidemiology_rows AS (
    SELECT * EXCLUDE (line_id, delivery, landed_at) FROM epidemiology_lines
    QUALIFY row_number() OVER (PARTITION BY location_key, date ORDER BY delivery DESC, line_id DESC) = 1
),
hospitalizations_rows AS (
    SELECT * EXCLUDE (line_id, delivery, landed_at) FROM hospitalizations_lines
    QUALIFY row_number() OVER (PARTITION BY location_key, date ORDER BY delivery DESC, line_id DESC) = 1
),
mobility_rows AS (
    SELECT * EXCLUDE (line_id, delivery, landed_at) FROM mobility_lines
    QUALIFY row_number() OVER (PARTITION BY location_key, date ORDER BY delivery DESC, line_id DESC) = 1
),
vaccinations_rows AS (
    SELECT * EXCLUDE (line_id, delivery, landed_at) FROM vaccinations_lines
    QUALIFY row_number() OVER (PARTITION BY location_key, date ORDER BY delivery DESC, line_id DESC) = 1
),
demographics_rows AS (
    SELECT * EXCLUDE (line_id, delivery, landed_at) FROM demographics_lines
    QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY delivery DESC, line_id DESC) = 1
),
health_rows AS (
    SELECT * EXCLUDE (line_id, delivery, landed_at) FROM health_lines
    QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY delivery DESC, line_id DESC) = 1
),
silver_rows AS (
    SELECT * FROM epidemiology_rows
    LEFT JOIN hospitalizations_rows USING (location_key, date)
    LEFT JOIN mobility_rows USING (location_key, date)
    LEFT JOIN vaccinations_rows USING (location_key, date)
),

-- The same rows as they stood after the first full history.
epidemiology_history AS (
    SELECT * EXCLUDE (line_id, delivery, landed_at) FROM epidemiology_lines WHERE delivery < 1
    QUALIFY row_number() OVER (PARTITION BY location_key, date ORDER BY delivery DESC, line_id DESC) = 1
),
hospitalizations_history AS (
    SELECT * EXCLUDE (line_id, delivery, landed_at) FROM hospitalizations_lines WHERE delivery < 1
    QUALIFY row_number() OVER (PARTITION BY location_key, date ORDER BY delivery DESC, line_id DESC) = 1
),
mobility_history AS (
    SELECT * EXCLUDE (line_id, delivery, landed_at) FROM mobility_lines WHERE delivery < 1
    QUALIFY row_number() OVER (PARTITION BY location_key, date ORDER BY delivery DESC, line_id DESC) = 1
),
vaccinations_history AS (
    SELECT * EXCLUDE (line_id, delivery, landed_at) FROM vaccinations_lines WHERE delivery < 1
    QUALIFY row_number() OVER (PARTITION BY location_key, date ORDER BY delivery DESC, line_id DESC) = 1
),
health_history AS (
    SELECT * EXCLUDE (line_id, delivery, landed_at) FROM health_lines WHERE delivery < 1
    QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY delivery DESC, line_id DESC) = 1
),
silver_history AS (
    SELECT * FROM epidemiology_history
    LEFT JOIN hospitalizations_history USING (location_key, date)
    LEFT JOIN mobility_history USING (location_key, date)
    LEFT JOIN vaccinations_history USING (location_key, date)
),

-- All lines of all feeds as they landed, without their measures.
dated_lines AS (
    SELECT 'epidemiology' AS feed, line_id, delivery, landed_at, location_key, date FROM epidemiology
    UNION ALL
    SELECT 'hospitalizations', line_id, delivery, landed_at, location_key, date FROM hospitalizations
    UNION ALL
    SELECT 'mobility', line_id, delivery, landed_at, location_key, date FROM mobility
    UNION ALL
    SELECT 'vaccinations', line_id, delivery, landed_at, location_key, date FROM vaccinations
),
keyed_lines AS (
    SELECT * FROM dated_lines WHERE location_key <> '' AND date IS NOT NULL
),
all_lines AS (
    SELECT * FROM dated_lines
    UNION ALL
    SELECT 'demographics', line_id, delivery, landed_at, location_key, NULL FROM demographics
    UNION ALL
    SELECT 'health', line_id, delivery, landed_at, location_key, NULL FROM health
),

-- The landed CSV files, line by line and field by field.
declared_columns AS (
    SELECT feed, column_name FROM (
        SELECT 'epidemiology' AS feed, column_name FROM (DESCRIBE epidemiology)
        UNION ALL SELECT 'hospitalizations', column_name FROM (DESCRIBE hospitalizations)
        UNION ALL SELECT 'mobility', column_name FROM (DESCRIBE mobility)
        UNION ALL SELECT 'vaccinations', column_name FROM (DESCRIBE vaccinations)
        UNION ALL SELECT 'demographics', column_name FROM (DESCRIBE demographics)
        UNION ALL SELECT 'health', column_name FROM (DESCRIBE health)
    )
    WHERE column_name NOT IN ('line_id', 'delivery', 'landed_at')
),
declared_measures AS (
    SELECT * FROM declared_columns WHERE column_name NOT IN ('date', 'location_key')
),
csv_files AS (
    SELECT DISTINCT file_id, feed, delivery, file_name,
           string_split(
               replace(regexp_replace(csv_text, '^\x{FEFF}', ''), chr(13) || chr(10), chr(10)),
               chr(10)
           ) AS lines
    FROM landed_files
),
csv_lines AS (
    SELECT *, string_split(line, ',') AS fields FROM (
        SELECT file_id, feed, delivery, string_split(lines[1], ',') AS header,
               generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
        FROM csv_files
    )
    WHERE line_no > 1 AND line <> ''
),
csv_checked_lines AS (
    SELECT *,
           feed NOT IN ('demographics', 'health') AS dated,
           fields[list_position(header, 'location_key')] AS location_key,
           fields[list_position(header, 'date')] AS date_text,
           CASE WHEN dated AND date_text >= '0001' AND regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
                THEN try_cast(date_text AS DATE) END AS date,
           CASE WHEN len(fields) <> len(header) THEN 'field_count'
                WHEN coalesce(location_key, '') = '' THEN 'missing_key'
                WHEN dated AND date IS NULL THEN 'bad_date' END AS reason
    FROM csv_lines WHERE feed IN (SELECT feed FROM declared_columns)
),
csv_measures AS (
    SELECT file_id, line_no, feed, location_key, date, column_name,
           fields[list_position(header, column_name)] AS raw_text,
           CASE WHEN regexp_full_match(raw_text, '-?[0-9]{1,12}([.]0)?')
                  OR regexp_full_match(raw_text, '-?[0-9]{1,12}[.][0-9]+')
                     AND feed NOT IN ('epidemiology', 'hospitalizations')
                THEN raw_text::DOUBLE END AS amount
    FROM csv_checked_lines JOIN declared_measures USING (feed)
    WHERE reason IS NULL
)
