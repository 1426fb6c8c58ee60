WITH days AS (
    SELECT location_key, date,
           unnest(['pfizer', 'moderna', 'janssen', 'sinovac']) AS maker,
           unnest([*COLUMNS('^new_vaccine_doses_administered_')]) AS given,
           unnest([*COLUMNS('^(cumulative|total)_vaccine_doses_administered_')]) AS so_far
    FROM vaccinations_rows
),
months AS (
    SELECT location_key, date_trunc('month', date)::DATE AS month_start, maker,
           sum(given) AS doses, arg_max(so_far, date) AS total_doses
    FROM days GROUP BY location_key, month_start, maker HAVING doses IS NOT NULL
)
SELECT *, CASE WHEN sum(doses) OVER makers > 0 THEN doses / sum(doses) OVER makers END AS dose_share
FROM months
WINDOW makers AS (PARTITION BY location_key, month_start)
