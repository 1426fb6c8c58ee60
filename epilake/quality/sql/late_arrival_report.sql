WITH arrivals AS (
    SELECT feed, delivery, (landed_at::DATE - date)::INTEGER AS days_late FROM keyed_lines
    QUALIFY row_number() OVER (PARTITION BY feed, location_key, date ORDER BY delivery, landed_at) = 1
)
SELECT feed, delivery,
       count(*) AS new_keys,
       count(*) FILTER (days_late > 14) AS late_keys,
       count(*) FILTER (days_late < 0) AS future_keys,
       list(days_late ORDER BY days_late)[(count(*) + 1) // 2] AS median_lag,
       max(days_late) AS max_lag
FROM arrivals
GROUP BY feed, delivery
