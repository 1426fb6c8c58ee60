SELECT location_key, date, replace(counter, 'cumulative_', '') AS metric, reported
FROM epidemiology_rows
UNPIVOT (reported FOR counter IN (COLUMNS('^cumulative_')))
