WITH RECURSIVE reports AS (
    SELECT location_key, date, new_confirmed FROM epidemiology_rows WHERE new_confirmed IS NOT NULL
),
passed_up AS (
    SELECT *, false AS is_derived FROM reports
    UNION ALL
    SELECT * FROM (
        SELECT regexp_extract(location_key, '(?s)^(.*)_', 1) AS location_key, date, new_confirmed, true
        FROM passed_up
    ) ANTI JOIN reports USING (location_key, date)
    WHERE location_key <> ''
)
SELECT location_key, date, sum(new_confirmed)::BIGINT AS cases, is_derived, count(*) AS source_count
FROM passed_up
GROUP BY location_key, date, is_derived
