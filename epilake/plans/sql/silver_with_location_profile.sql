SELECT * FROM silver_rows
LEFT JOIN demographics_rows USING (location_key)
LEFT JOIN health_rows USING (location_key)
