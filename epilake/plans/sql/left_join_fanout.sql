SELECT location_key, date,
       epidemiology.line_id AS epidemiology_line_id,
       hospitalizations.line_id AS hospitalizations_line_id,
       CASE WHEN regexp_full_match(new_confirmed, '-?[0-9]{1,12}([.]0)?')
            THEN new_confirmed::DOUBLE::BIGINT END AS new_confirmed,
       new_hospitalized_patients
FROM epidemiology LEFT JOIN hospitalizations USING (location_key, date)
