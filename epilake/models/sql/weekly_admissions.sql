WITH weeks AS (
    SELECT location_key, date_trunc('week', date)::DATE AS monday,
           sum(greatest(new_hospitalized_patients, 0))::BIGINT AS admissions
    FROM hospitalizations_rows
    GROUP BY location_key, monday HAVING count(new_hospitalized_patients) = 7
)
SELECT known.location_key, known.monday + 7 AS week_start,
       known.admissions AS previous, coming.admissions AS actual
FROM weeks AS known
LEFT JOIN weeks AS coming
       ON coming.location_key = known.location_key AND coming.monday = known.monday + 7
WHERE week_start >= DATE '2021-03-29'
