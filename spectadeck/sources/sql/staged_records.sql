-- Every record line with the list of its field texts, or with null if it is malformed.
WITH cut AS (
    SELECT *,
           CASE target_table WHEN 'viewer_events' THEN 15 WHEN 'cards' THEN 9 ELSE 4 END AS width,
           CASE WHEN target_table = 'card_hands' THEN string_split(line_text, ',')
                WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+')
                THEN [item[2:] FOR item IN
                      regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",]*)')]
           END AS pieces
    FROM {{staged_lines}}
    WHERE target_table IS NOT NULL AND line_no > 1
)
SELECT target_table, file_path, line_no, line_text,
       CASE WHEN len(pieces) = width THEN [
           CASE WHEN piece IN ('', '\N') THEN NULL
                WHEN target_table != 'card_hands' AND starts_with(piece, '"')
                THEN replace(piece[2:-2], '""', '"')
                ELSE piece END
           FOR piece IN pieces
       ] END AS texts
FROM cut
