SELECT days.location_key, days.date, new_confirmed, new_deceased,
       totals.date AS vaccination_date,
       cumulative_persons_fully_vaccinated AS fully_vaccinated,
       (days.date - totals.date)::INTEGER AS age_days
FROM epidemiology_rows AS days
ASOF LEFT JOIN (
    SELECT * FROM vaccinations_rows WHERE cumulative_persons_fully_vaccinated IS NOT NULL
) AS totals ON totals.location_key = days.location_key AND totals.date <= days.date
