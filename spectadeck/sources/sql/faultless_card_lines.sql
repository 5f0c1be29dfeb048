-- The staged card lines that break no rule on their own.
SELECT *
FROM (
    SELECT max(number) FILTER (column_name = 'card_id') AS card_id,
           max(number) FILTER (column_name = 'game_id') AS game_id,
           max(raw_value) FILTER (column_name = 'game_name') AS game_name,
           max(number) FILTER (column_name = 'season_id') AS season_id,
           max(raw_value) FILTER (column_name = 'season_name') AS season_name,
           max(number) FILTER (column_name = 'card_index')::INTEGER AS card_index,
           max(number) FILTER (column_name = 'card_level')::INTEGER AS card_level,
           max(raw_value) FILTER (column_name = 'card_type') AS card_type,
           max(flag) AS match_end_card,
           file_path, line_no
    FROM {{staged_fields}}
    WHERE target_table = 'cards'
    GROUP BY file_path, line_no
    HAVING NOT bool_or(is_mistyped)
) c
WHERE card_id IS NOT NULL
  AND (length(game_name) > 16 OR length(season_name) > 13 OR length(card_type) > 36) IS NOT TRUE
  AND (season_id IS NULL OR game_id IS NULL
       OR EXISTS (FROM game_seasons s WHERE s.season_id = c.season_id AND s.game_id = c.game_id))
