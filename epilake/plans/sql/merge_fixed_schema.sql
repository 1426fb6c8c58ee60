SELECT COLUMNS(lambda name: NOT regexp_matches(name, 'sinovac|(fully_vaccinated|administered)_janssen'))
FROM vaccinations_rows
