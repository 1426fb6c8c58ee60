WITH visits AS (
    SELECT location_key, date, mobility_retail_and_recreation AS retail,
           unnest([0, 7, 14, 21, 28]) AS lag_days
    FROM mobility_rows
)
SELECT visits.location_key, lag_days,
       count(*)::INTEGER AS pair_count,
       CASE WHEN min(retail) < max(retail) AND min(new_confirmed) < max(new_confirmed)
            THEN corr(retail, new_confirmed) END AS correlation
FROM visits
JOIN epidemiology_rows AS later
  ON later.location_key = visits.location_key AND later.date = visits.date + lag_days
WHERE retail IS NOT NULL AND new_confirmed IS NOT NULL
GROUP BY visits.location_key, lag_days
HAVING count(*) >= 30
