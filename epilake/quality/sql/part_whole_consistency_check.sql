WITH rules (part, whole) AS (VALUES
    ('current_intensive_care_patients', 'current_hospitalized_patients'),
    ('current_ventilator_patients', 'current_intensive_care_patients'),
    ('new_hospitalized_patients', 'cumulative_hospitalized_patients'),
    ('cumulative_persons_fully_vaccinated', 'cumulative_persons_vaccinated'),
    ('cumulative_persons_vaccinated', 'cumulative_vaccine_doses_administered'),
    ('cumulative_vaccine_doses_administered_pfizer', 'cumulative_vaccine_doses_administered'),
    ('cumulative_vaccine_doses_administered_moderna', 'cumulative_vaccine_doses_administered'),
    ('cumulative_vaccine_doses_administered_janssen', 'cumulative_vaccine_doses_administered'),
    ('total_vaccine_doses_administered_sinovac', 'cumulative_vaccine_doses_administered')
),
cells AS (
    SELECT 'hospitalizations' AS feed, * FROM hospitalizations_rows
    UNPIVOT (amount FOR measure IN (COLUMNS(* EXCLUDE (location_key, date))))
    UNION ALL
    SELECT 'vaccinations', * FROM vaccinations_rows
    UNPIVOT (amount FOR measure IN (COLUMNS(* EXCLUDE (location_key, date))))
)
SELECT feed, location_key, date, part, part_value, whole, whole_value
FROM (SELECT * RENAME (measure AS part, amount AS part_value) FROM cells)
JOIN rules USING (part)
JOIN (SELECT * RENAME (measure AS whole, amount AS whole_value) FROM cells)
     USING (feed, location_key, date, whole)
WHERE part_value > whole_value
