-- Rows, nulls, distinct values and longest text for every column of the base tables.
WITH cells AS (
    SELECT 'games' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM games)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'game_seasons', * FROM (SELECT COLUMNS(*)::VARCHAR FROM game_seasons)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cards', * FROM (SELECT COLUMNS(*)::VARCHAR FROM cards)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'viewer_events', * FROM (SELECT COLUMNS(*)::VARCHAR FROM viewer_events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'card_hands', * FROM (SELECT COLUMNS(*)::VARCHAR FROM card_hands)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       max(length(cell)) FILTER (column_name IN (
           'name', 'game_name', 'season_name', 'card_type', 'message_type',
           'hand_shuffled_card_ids', 'match_end_card_ids', 'reason'
       ))::INTEGER AS longest_text
FROM cells
GROUP BY table_name, column_name
