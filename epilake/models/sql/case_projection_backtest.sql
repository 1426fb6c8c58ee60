WITH RECURSIVE days AS (
    SELECT location_key, date, greatest(new_confirmed, 0) AS cases
    FROM epidemiology_rows WHERE new_confirmed IS NOT NULL
),
sundays AS (
    SELECT location_key, date AS origin_date,
           list(cases::DOUBLE) OVER past AS known,
           CASE WHEN count(*) OVER ahead = 14 THEN (sum(cases) OVER ahead)::BIGINT END AS actual_14d
    FROM days
    WINDOW past AS (
               PARTITION BY location_key ORDER BY date
               RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND CURRENT ROW
           ),
           ahead AS (
               PARTITION BY location_key ORDER BY date
               RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 14 DAYS FOLLOWING
           )
    QUALIFY isodow(date) = 7 AND len(known) = 14
),
projections AS (
    SELECT location_key, origin_date, actual_14d, known AS series,
           list_sum(known[8:14])
               / nullif(list_sum([list_avg(known[d - 7:d - 1]) FOR d IN range(8, 15)]), 0) AS growth
    FROM sundays
    UNION ALL
    SELECT location_key, origin_date, actual_14d,
           list_append(series, growth * list_avg(series[-7:])), growth
    FROM projections WHERE len(series) < 28 AND growth IS NOT NULL
)
SELECT location_key, origin_date, growth, list_sum(series[15:28]) AS projected_14d, actual_14d
FROM projections
WHERE len(series) = 28
