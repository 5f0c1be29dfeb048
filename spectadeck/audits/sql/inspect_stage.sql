-- Each staged file with its lines, its type errors and the earlier file that it repeats.
WITH files AS (
    SELECT folder, file_path, target_table, count(*) - 1 AS data_lines,
           string_agg(line_text || chr(10), '' ORDER BY line_no) AS content
    FROM {{staged_lines}}
    GROUP BY ALL
),
errors AS (
    SELECT target_table, file_path, min(line_no) AS first_bad_line,
           count(*) FILTER (column_name = '*') AS malformed,
           count(DISTINCT line_no) FILTER (column_name != '*') AS mistyped
    FROM {{check_types}}
    GROUP BY ALL
)
SELECT folder, file_path, target_table, strlen(content) AS size_bytes, data_lines,
       if(target_table IS NULL, NULL, coalesce(malformed, 0)) AS malformed_lines,
       if(target_table IS NULL, NULL, coalesce(mistyped, 0)) AS bad_value_lines,
       first_bad_line,
       nullif(min(file_path) OVER (PARTITION BY folder, content), file_path) AS copy_of
FROM files LEFT JOIN errors USING (target_table, file_path)
