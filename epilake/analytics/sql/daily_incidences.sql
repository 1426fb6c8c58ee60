SELECT date, new_confirmed * 100000 / population AS incidence
FROM epidemiology_rows JOIN demographics_rows USING (location_key)
WHERE new_confirmed IS NOT NULL AND population > 0
