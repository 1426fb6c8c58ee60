WITH per_delivery AS (
    SELECT * FROM vaccinations_lines
    QUALIFY row_number() OVER (PARTITION BY location_key, date, delivery ORDER BY line_id DESC) = 1
)
SELECT location_key, date, measure,
       first(amount ORDER BY delivery) AS stored_value,
       last(amount ORDER BY delivery) AS latest_value
FROM per_delivery
UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS('_(pfizer|moderna|janssen|sinovac)$')))
GROUP BY location_key, date, measure
HAVING stored_value IS DISTINCT FROM latest_value
