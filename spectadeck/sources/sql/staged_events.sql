-- The staged events that a load accepts, with the file that each comes from.
SELECT * EXCLUDE (line_no, line_text, fault)
FROM {{checked_event_lines}}
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_path, line_no) = 1
