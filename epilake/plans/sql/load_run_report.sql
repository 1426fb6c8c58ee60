WITH lines AS (
    SELECT *, coalesce(location_key <> '', false)
              AND (date IS NOT NULL OR feed IN ('demographics', 'health')) AS keyed,
           min(delivery) OVER (PARTITION BY feed, location_key, date) AS first_delivery
    FROM all_lines
),
counts AS (
    SELECT feed, delivery,
           count(*) AS rows_in,
           count(*) FILTER (NOT keyed) AS quarantined,
           count(DISTINCT (location_key, date)) FILTER (keyed AND delivery = first_delivery) AS inserted,
           count(DISTINCT (location_key, date)) FILTER (keyed AND delivery > first_delivery) AS updated
    FROM lines GROUP BY feed, delivery
)
SELECT feed, delivery,
       CASE WHEN EXISTS (
           SELECT 1 FROM lines WHERE keyed AND feed = counts.feed AND delivery < counts.delivery
       ) THEN 'merge' ELSE 'full' END AS load_mode,
       rows_in, quarantined, rows_in - quarantined - inserted - updated AS superseded,
       inserted, updated,
       (SELECT count(DISTINCT (location_key, date)) FROM lines
        WHERE keyed AND feed = counts.feed AND delivery <= counts.delivery) AS rows_after
FROM counts
