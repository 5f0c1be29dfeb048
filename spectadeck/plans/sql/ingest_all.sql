-- Rows offered, loaded and rejected per base table.
SELECT table_name, offered_rows, loaded_rows, offered_rows - loaded_rows AS rejected_rows
FROM (
    SELECT *, if(table_name IN ('games', 'game_seasons'), loaded_rows, (
                  SELECT count(*) FROM {{staged_lines}}
                  WHERE target_table = table_name AND line_no > 1
              )) AS offered_rows
    FROM (
        SELECT 'games' AS table_name, count(*) AS loaded_rows FROM games
        UNION ALL SELECT 'game_seasons', count(*) FROM game_seasons
        UNION ALL SELECT 'cards', count(*) FROM {{load_cards}}
        UNION ALL SELECT 'viewer_events', count(*) FROM {{load_events}}
        UNION ALL SELECT 'card_hands', count(*) FROM {{load_hands}}
    )
)
