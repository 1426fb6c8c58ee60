SELECT depth, country, week_start,
       count(*) AS row_count,
       count(DISTINCT location_key) AS locations,
       sum(new_confirmed)::BIGINT AS confirmed,
       sum(new_deceased)::BIGINT AS deceased,
       sum(new_hospitalized_patients)::BIGINT AS admissions,
       sum(new_vaccine_doses_administered) AS doses
FROM (
    SELECT *, (len(string_split(location_key, '_')) - 1)::INTEGER AS depth,
           split_part(location_key, '_', 1) AS country,
           date_trunc('week', date)::DATE AS week_start
    FROM silver_rows
)
GROUP BY depth, CUBE (country, week_start)
