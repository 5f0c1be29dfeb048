-- Every record of the staged event files with its own fault, if any.
SELECT file_path, line_no, line_text, fault FROM {{checked_event_lines}}
