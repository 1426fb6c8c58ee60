SELECT * EXCLUDE (line_id, delivery, landed_at) FROM vaccinations_lines WHERE delivery >= 1
QUALIFY row_number() OVER (PARTITION BY location_key, date ORDER BY delivery DESC, line_id DESC) = 1
