WITH known AS (
    SELECT location_key, date AS source_date, cumulative_confirmed,
           max(date) OVER (PARTITION BY location_key) AS last_known
    FROM epidemiology_rows WHERE cumulative_confirmed IS NOT NULL
),
reached AS (SELECT *, source_date + unnest(range(15))::INTEGER AS date FROM known)
SELECT location_key, date, source_date, cumulative_confirmed, source_date < date AS is_filled
FROM reached
WHERE date <= last_known
QUALIFY row_number() OVER (PARTITION BY location_key, date ORDER BY source_date DESC) = 1
