WITH earlier AS (
    SELECT *, true AS existed FROM silver_history
    UNPIVOT INCLUDE NULLS (was FOR measure IN (COLUMNS(* EXCLUDE (location_key, date))))
),
present AS (
    SELECT * FROM silver_rows
    UNPIVOT INCLUDE NULLS (is_now FOR measure IN (COLUMNS(* EXCLUDE (location_key, date))))
),
measures AS (
    SELECT column_name AS measure FROM declared_measures WHERE feed NOT IN ('demographics', 'health')
)
SELECT measure,
       count(*) FILTER (existed AND was IS NULL AND is_now IS NOT NULL) AS filled,
       count(*) FILTER (existed AND was IS NOT NULL AND is_now IS NULL) AS cleared,
       count(*) FILTER (existed AND was <> is_now) AS changed,
       count(*) FILTER (existed AND was IS NOT DISTINCT FROM is_now) AS same,
       count(*) FILTER (existed IS NULL AND is_now IS NOT NULL) AS added
FROM measures
LEFT JOIN present USING (measure)
LEFT JOIN earlier USING (location_key, date, measure)
GROUP BY measure
