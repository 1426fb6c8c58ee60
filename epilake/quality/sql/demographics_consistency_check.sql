SELECT location_key, breakdown, population, breakdown_sum
FROM (
    SELECT location_key, population,
           population_male + population_female AS sex,
           population_rural + population_urban AS settlement,
           list_reduce([*COLUMNS('^population_age_')], lambda a, b: a + b) AS age
    FROM demographics_rows
) UNPIVOT (breakdown_sum FOR breakdown IN (sex, settlement, age))
WHERE abs(breakdown_sum - population) > abs(population) / 100
