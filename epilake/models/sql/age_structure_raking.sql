WITH RECURSIVE bands AS (
    SELECT location_key, population, age_band, reported FROM demographics_rows
    UNPIVOT INCLUDE NULLS (reported FOR age_band IN (COLUMNS('^population_age_')))
),
parents AS (
    SELECT location_key AS family, age_band,
           reported / sum(reported) OVER (PARTITION BY location_key) AS band_share
    FROM bands
    QUALIFY count(*) FILTER (reported > 0) OVER (PARTITION BY location_key) = 9
),
steps AS (
    SELECT 0 AS step, family, location_key, bands.age_band, population,
           band_share * sum(population) OVER (PARTITION BY family, bands.age_band) AS target,
           CASE WHEN reported > 0 THEN reported ELSE population / 9 END AS persons
    FROM bands
    JOIN parents ON family = regexp_extract(location_key, '(?s)^(.*)_', 1)
                AND parents.age_band = bands.age_band
    WHERE population > 0
    UNION ALL
    SELECT step + 1, family, location_key, age_band, population, target,
           persons * CASE WHEN step % 2 = 0
                          THEN target / sum(persons) OVER (PARTITION BY family, age_band)
                          ELSE population / sum(persons) OVER (PARTITION BY location_key) END
    FROM steps WHERE step < 40
)
SELECT location_key, age_band, persons FROM steps WHERE step = 40
