SELECT feed, delivery, location_key, date,
       count(*) AS line_count,
       count(DISTINCT line_id) AS distinct_lines,
       max(line_id) AS winning_line_id
FROM keyed_lines AS incoming
WHERE EXISTS (
    SELECT 1 FROM keyed_lines
    WHERE feed = incoming.feed AND location_key = incoming.location_key AND date = incoming.date
      AND delivery < incoming.delivery
)
GROUP BY feed, delivery, location_key, date
HAVING count(*) > 1
