SELECT feed, location_key,
       min(date) AS first_date,
       max(date) AS last_date,
       count(DISTINCT date) AS days_reported,
       max(landed_at) AS last_landed_at,
       (max(max(date)) OVER (PARTITION BY feed) - max(date))::INTEGER AS days_behind
FROM keyed_lines
WHERE date <= landed_at::DATE
GROUP BY feed, location_key
