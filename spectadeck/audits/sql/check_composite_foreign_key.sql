-- The season and game pairs that are in use but do not exist.
SELECT table_name, season_id, game_id, count(*) AS row_count, min(row_id) AS first_id
FROM (
    SELECT 'cards' AS table_name, season_id, game_id, card_id AS row_id FROM cards
    UNION SELECT 'viewer_events', season_id, game_id, event_id FROM viewer_events
    UNION SELECT 'incoming_events', season_id, game_id, receipt_id FROM incoming_events
)
ANTI JOIN game_seasons USING (season_id, game_id)
WHERE season_id IS NOT NULL AND game_id IS NOT NULL
GROUP BY ALL
