SELECT parent.location_key, parent.date,
       parent.new_confirmed AS reported,
       count(*) AS child_count,
       sum(child.new_confirmed)::BIGINT AS child_sum,
       reported - child_sum AS difference
FROM epidemiology_rows AS parent
JOIN epidemiology_rows AS child
  ON regexp_extract(child.location_key, '(?s)^(.*)_', 1) = parent.location_key
 AND child.date = parent.date
WHERE parent.new_confirmed IS NOT NULL AND child.new_confirmed IS NOT NULL
GROUP BY parent.location_key, parent.date, parent.new_confirmed
