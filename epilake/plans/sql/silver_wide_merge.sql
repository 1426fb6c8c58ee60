SELECT now.*,
       CASE WHEN earlier.date IS NULL THEN 'inserted'
            WHEN now IS DISTINCT FROM earlier THEN 'changed'
            ELSE 'same' END AS change_type
FROM silver_rows AS now
LEFT JOIN silver_history AS earlier
       ON earlier.location_key = now.location_key AND earlier.date = now.date
