-- The lines that loading the event log sets aside.
SELECT file_path, line_no, line_text, coalesce(l.fault, 'repeated_key') AS fault
FROM {{checked_event_lines}} l
QUALIFY l.fault IS NOT NULL
     OR row_number() OVER (PARTITION BY event_id, l.fault ORDER BY file_path, line_no) > 1
