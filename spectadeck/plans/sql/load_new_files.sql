-- The line counts of each event file, loaded once.
SELECT file_path, data_lines, coalesce(loaded, 0) AS loaded_rows,
       data_lines - coalesce(loaded, 0) AS rejected_rows, 1::BIGINT AS times_loaded
FROM (
    SELECT file_path, count(*) FILTER (line_no > 1) AS data_lines FROM {{staged_lines}}
    WHERE target_table = 'viewer_events' GROUP BY file_path
)
LEFT JOIN (SELECT file_path, count(*) AS loaded FROM {{staged_events}} GROUP BY file_path)
USING (file_path)
