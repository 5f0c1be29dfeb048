-- The staged hand lines whose values are of their types.
SELECT max(number) FILTER (column_name = 'card_position') AS card_position,
       max(number) FILTER (column_name = 'card_id') AS card_id,
       max(number) FILTER (column_name = 'event_id') AS event_id,
       max(flag) AS match_end_card,
       file_path, line_no
FROM {{staged_fields}}
WHERE target_table = 'card_hands'
GROUP BY file_path, line_no
HAVING NOT bool_or(is_mistyped)
