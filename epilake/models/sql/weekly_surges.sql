WITH weeks AS (
    SELECT location_key, date_trunc('week', date)::DATE AS monday, sum(new_confirmed)::BIGINT AS cases
    FROM epidemiology_rows
    GROUP BY location_key, monday HAVING count(new_confirmed) = 7
)
SELECT known.location_key, known.monday + 7 AS week_start,
       known.cases AS previous, 5 * coming.cases > 6 * known.cases AS surged
FROM weeks AS known
LEFT JOIN weeks AS coming
       ON coming.location_key = known.location_key AND coming.monday = known.monday + 7
WHERE week_start >= DATE '2021-03-29' AND known.cases >= 20
