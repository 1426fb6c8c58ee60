SELECT * FROM silver_rows
SEMI JOIN (
    SELECT * FROM dated_lines WHERE delivery = (SELECT max(delivery) FROM dated_lines)
) USING (location_key, date)
