WITH lines AS (
    SELECT feed, location_key AS location, split_part(location_key, '_', 1) AS country,
           count(*) OVER (PARTITION BY feed) AS feed_lines
    FROM all_lines WHERE location_key IS NOT NULL
)
SELECT feed, key_kind, heavy_key, feed_lines, count(*) AS estimated_lines
FROM lines UNPIVOT (heavy_key FOR key_kind IN (location, country))
GROUP BY feed, key_kind, heavy_key, feed_lines
HAVING 100 * count(*) >= feed_lines
