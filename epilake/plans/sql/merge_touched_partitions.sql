WITH sent AS (
    SELECT location_key, date, bool_or(delivery < 1) AS stored, bool_or(delivery >= 1) AS incoming
    FROM mobility_lines GROUP BY ALL
)
SELECT date,
       count(*) FILTER (stored) AS rows_before,
       count(*) FILTER (stored AND incoming) AS updated,
       count(*) FILTER (NOT stored) AS inserted,
       count(*) AS rows_after,
       bool_or(incoming) AS touched,
       sum(list_count([*COLUMNS('^mobility_')]))::BIGINT AS filled_cells
FROM mobility_rows JOIN sent USING (location_key, date)
GROUP BY date
