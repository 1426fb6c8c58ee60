WITH peaks AS (
    SELECT location_key, date_trunc('week', date)::DATE AS week_start,
           current_hospitalized_patients AS peak_patients, date AS peak_date
    FROM hospitalizations_rows WHERE current_hospitalized_patients IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_key, week_start ORDER BY peak_patients DESC, date) = 1
),
rates AS (
    SELECT location_key AS rate_key, hospital_beds_per_1000 AS rate FROM health_rows WHERE rate > 0
)
SELECT peaks.*,
       CASE WHEN own.rate IS NOT NULL THEN 'own'
            WHEN national.rate IS NOT NULL THEN 'country'
            ELSE 'none' END AS rate_source,
       CASE WHEN population > 0 THEN population * coalesce(own.rate, national.rate) / 1000 END AS beds,
       peak_patients / beds AS occupancy
FROM peaks
LEFT JOIN demographics_rows USING (location_key)
LEFT JOIN rates AS own ON own.rate_key = location_key
LEFT JOIN rates AS national ON national.rate_key = split_part(location_key, '_', 1)
