WITH cells AS (
    SELECT 'epidemiology' AS feed, measure, cell IS NOT NULL AS sent,
           CASE WHEN regexp_full_match(cell, '-?[0-9]{1,12}([.]0)?') THEN cell::DOUBLE END AS amount,
           NULL::BIGINT AS exact
    FROM epidemiology UNPIVOT INCLUDE NULLS (cell FOR measure IN (COLUMNS('^(new|cumulative)_')))
    UNION ALL
    SELECT 'hospitalizations', measure, cell IS NOT NULL, cell, cell
    FROM hospitalizations UNPIVOT INCLUDE NULLS (cell FOR measure IN (COLUMNS('_patients$')))
    UNION ALL
    SELECT feed, measure, cell IS NOT NULL, CASE WHEN isfinite(cell) THEN cell + 0 END, NULL
    FROM (
        SELECT 'mobility' AS feed, * FROM mobility
        UNION ALL BY NAME SELECT 'vaccinations' AS feed, * FROM vaccinations
        UNION ALL BY NAME SELECT 'demographics' AS feed, * FROM demographics
        UNION ALL BY NAME SELECT 'health' AS feed, * FROM health
    ) UNPIVOT INCLUDE NULLS (cell FOR measure IN (
        COLUMNS(* EXCLUDE (feed, line_id, delivery, landed_at, location_key, date))
    ))
)
SELECT feed, measure,
       count(sent) AS line_count,
       count(*) FILTER (NOT sent) AS missing,
       count(*) FILTER (sent AND amount IS NULL) AS rejected,
       count(*) FILTER (amount < 0) AS negatives,
       count(DISTINCT (amount, exact)) FILTER (amount IS NOT NULL) AS distinct_values,
       min(amount) AS min_value,
       max(amount) AS max_value
FROM (SELECT feed, column_name AS measure FROM declared_measures)
LEFT JOIN cells USING (feed, measure)
GROUP BY feed, measure
