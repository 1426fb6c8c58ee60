WITH days AS (
    SELECT *, lead(date) OVER (PARTITION BY feed, location_key ORDER BY date) AS next_date
    FROM (SELECT DISTINCT feed, location_key, date FROM keyed_lines WHERE date <= landed_at::DATE)
)
SELECT feed, location_key, date + 1 AS gap_start, next_date - 1 AS gap_end,
       (next_date - date - 1)::INTEGER AS missing_days
FROM days
WHERE next_date - date > 1
