-- Every record of the staged event files: its values, and the first rule of a line that it breaks.
WITH typed AS (
    SELECT max(number) FILTER (column_name = 'event_id') AS event_id,
           max(number) FILTER (column_name = 'user_id') AS user_id,
           max(raw_value) FILTER (column_name = 'message_type') AS message_type,
           max(number) FILTER (column_name = 'message_type_id')::INTEGER AS message_type_id,
           max(instant) AS timestamp_utc,
           max(raw_value) FILTER (column_name = 'hand_shuffled_card_ids') AS hand_shuffled_card_ids,
           max(raw_value) FILTER (column_name = 'match_end_card_ids') AS match_end_card_ids,
           max(number) FILTER (column_name = 'selected_card_id') AS selected_card_id,
           max(number) FILTER (column_name = 'failed_card_id') AS failed_card_id,
           max(raw_value) FILTER (column_name = 'reason') AS reason,
           max(number) FILTER (column_name = 'active_card_failed_card_id_points')::INTEGER
               AS active_card_failed_card_id_points,
           max(number) FILTER (column_name = 'succeeded_card_id') AS succeeded_card_id,
           max(number) FILTER (column_name = 'active_card_id_succeeded_points')::INTEGER
               AS active_card_id_succeeded_points,
           max(number) FILTER (column_name = 'season_id') AS season_id,
           max(number) FILTER (column_name = 'game_id') AS game_id,
           file_path, line_no, bool_or(is_mistyped) AS is_mistyped
    FROM {{staged_fields}}
    WHERE target_table = 'viewer_events'
    GROUP BY file_path, line_no
)
SELECT e.* EXCLUDE (file_path, line_no, is_mistyped), r.file_path, r.line_no, r.line_text,
       CASE WHEN r.texts IS NULL THEN 'malformed'
            WHEN is_mistyped THEN 'bad_value'
            WHEN event_id IS NULL OR user_id IS NULL THEN 'null_required'
            WHEN length(message_type) > 19 OR length(hand_shuffled_card_ids) > 40
                 OR length(match_end_card_ids) > 20 OR length(reason) > 12 THEN 'too_long'
            WHEN season_id IS NOT NULL AND game_id IS NOT NULL AND NOT EXISTS (
                FROM game_seasons s WHERE s.season_id = e.season_id AND s.game_id = e.game_id
            ) THEN 'unknown_season' END AS fault
FROM {{staged_records}} r
LEFT JOIN typed e ON e.file_path = r.file_path AND e.line_no = r.line_no
WHERE target_table = 'viewer_events'
