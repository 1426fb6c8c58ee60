SELECT DISTINCT line_id,
       coalesce(nullif(lines.location_key, ''), 'NA') AS location_key,
       coalesce(lines.date, DATE '1900-09-09') AS date,
       COLUMNS('_patients$'),
       CASE WHEN length(lines.location_key) > 10 THEN 'too_long'
            WHEN coalesce(lines.location_key, '') = '' OR lines.date IS NULL THEN 'defaulted'
            ELSE 'accepted' END AS outcome
FROM hospitalizations AS lines
