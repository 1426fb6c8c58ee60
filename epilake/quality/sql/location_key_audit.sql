WITH keys AS (
    SELECT location_key,
           count(*) AS line_count,
           count(DISTINCT feed)::INTEGER AS feed_count,
           count(*) FILTER (feed = 'demographics') AS known_lines,
           translate(trim(location_key, ' '),
                     'abcdefghijklmnopqrstuvwxyz-', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ_') AS plain
    FROM all_lines WHERE location_key IS NOT NULL GROUP BY location_key
)
SELECT location_key, line_count, feed_count,
       length(location_key) > 10 AS too_long,
       known_lines > 0 AS in_demographics,
       (SELECT known.location_key FROM keys AS known
        WHERE keys.known_lines = 0 AND known.known_lines > 0
          AND known.plain = keys.plain AND known.plain <> ''
        ORDER BY known.known_lines DESC, known.location_key LIMIT 1) AS suggested_key
FROM keys
