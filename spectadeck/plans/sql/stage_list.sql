-- The staged files, with their sizes and target tables.
SELECT folder, file_path, target_table, sum(strlen(line_text) + 1)::BIGINT AS size_bytes
FROM {{staged_lines}}
GROUP BY ALL
