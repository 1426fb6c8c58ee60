SELECT regexp_extract(location_key, '(?s)^(.*)_', 1) AS parent_key, date,
       count(*) AS child_count,
       sum(population) AS covered_population,
       sum(COLUMNS('^mobility_.*') * population)
           / sum(CASE WHEN COLUMNS('^mobility_.*') IS NOT NULL THEN population END) AS '\0'
FROM mobility_rows JOIN demographics_rows USING (location_key)
WHERE parent_key <> '' AND population > 0
GROUP BY parent_key, date
