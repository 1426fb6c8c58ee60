WITH metrics AS (
    SELECT location_key, date,
           unnest(['confirmed', 'deceased', 'recovered', 'tested']) AS metric,
           unnest([*COLUMNS('^new_')]) AS daily,
           unnest([*COLUMNS('^cumulative_')]) AS total
    FROM epidemiology_rows
)
SELECT today.location_key, today.date, today.metric,
       today.daily AS reported_new,
       today.total - yesterday.total AS implied_new,
       implied_new < 0 AS total_fell
FROM metrics AS today
JOIN metrics AS yesterday
  ON yesterday.location_key = today.location_key AND yesterday.metric = today.metric
 AND yesterday.date = today.date - 1
WHERE reported_new <> implied_new
