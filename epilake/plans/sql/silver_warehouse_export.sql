SELECT date,
       count(*) AS row_count,
       sum(new_confirmed)::BIGINT AS confirmed,
       sum(list_count([*COLUMNS(* EXCLUDE (location_key, date))]))::BIGINT AS filled_cells
FROM silver_rows
GROUP BY date
