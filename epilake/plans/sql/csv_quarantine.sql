SELECT file_id, line_no, '' AS column_name, reason, line AS raw_text
FROM csv_checked_lines WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, line_no, column_name, 'bad_number', raw_text
FROM csv_measures WHERE raw_text <> '' AND amount IS NULL
