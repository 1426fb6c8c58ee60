SELECT feed, coalesce(month, 'all') AS period,
       count(*) AS line_count,
       count(DISTINCT location_key) AS locations,
       count(DISTINCT (location_key, date)) AS location_days
FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM keyed_lines)
GROUP BY GROUPING SETS ((feed, month), (feed))
