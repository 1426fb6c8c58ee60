WITH lines AS (
    SELECT *, row_number() OVER (
        PARTITION BY location_key, date, delivery < 1 ORDER BY delivery DESC, line_id DESC
    ) = 1 AS is_newest
    FROM (SELECT DISTINCT * FROM hospitalizations)
),
target AS (
    SELECT * FROM lines WHERE delivery < 1 AND (is_newest OR location_key IS NULL OR date IS NULL)
),
incoming AS (SELECT * FROM lines WHERE delivery >= 1)
SELECT line_id, location_key, date, COLUMNS('_patients$'), row_action FROM (
    SELECT *, 'kept' AS row_action FROM target ANTI JOIN incoming USING (location_key, date)
    UNION ALL
    SELECT *, 'updated' FROM incoming SEMI JOIN target USING (location_key, date) WHERE is_newest
    UNION ALL
    SELECT *, 'inserted' FROM incoming ANTI JOIN target USING (location_key, date)
)
