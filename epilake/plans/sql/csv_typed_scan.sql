SELECT file_id, line_no, column_name AS measure, feed, location_key, date, amount
FROM csv_measures
WHERE amount IS NOT NULL
