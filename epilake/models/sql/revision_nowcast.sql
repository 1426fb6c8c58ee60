WITH keys AS (
    SELECT location_key, date, split_part(location_key, '_', 1) AS country,
           (SELECT max(delivery) FROM epidemiology) - min(delivery) AS deliveries_since,
           (first(landed_at ORDER BY delivery, line_id DESC)::DATE - date)::INTEGER AS age_days,
           first(new_confirmed ORDER BY delivery, line_id DESC) AS reported,
           last(new_confirmed ORDER BY delivery, line_id) AS settled
    FROM epidemiology_lines GROUP BY location_key, date
),
factors AS (
    SELECT country, age_days, sum(settled) / nullif(sum(reported), 0) AS learned
    FROM keys WHERE deliveries_since >= 2 AND reported >= 0 AND settled >= 0
    GROUP BY country, age_days
)
SELECT location_key, date, age_days, reported,
       coalesce(learned, 1) AS factor, reported * factor AS nowcast
FROM keys LEFT JOIN factors USING (country, age_days)
WHERE deliveries_since = 0 AND reported IS NOT NULL
