SELECT feed, location_key, date,
       CASE WHEN location_key IN (SELECT location_key FROM epidemiology_lines)
            THEN 'missing_date' ELSE 'unknown_location' END AS reason,
       min(delivery) AS first_delivery
FROM keyed_lines ANTI JOIN epidemiology_lines USING (location_key, date)
GROUP BY feed, location_key, date
