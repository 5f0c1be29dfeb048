-- The malformed lines and mistyped values of the stage.
SELECT target_table, file_path, line_no, '*' AS column_name, line_text AS raw_value
FROM {{staged_records}} WHERE texts IS NULL
UNION ALL
SELECT target_table, file_path, line_no, column_name, raw_value
FROM {{staged_fields}} WHERE is_mistyped
