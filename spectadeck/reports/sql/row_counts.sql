-- The number of rows in each base table.
SELECT 'games' AS table_name, count(*) AS row_count FROM games
UNION ALL SELECT 'game_seasons', count(*) FROM game_seasons
UNION ALL SELECT 'cards', count(*) FROM cards
UNION ALL SELECT 'viewer_events', count(*) FROM viewer_events
UNION ALL SELECT 'card_hands', count(*) FROM card_hands
