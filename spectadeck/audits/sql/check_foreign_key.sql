-- The ids without a parent.
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'game_seasons', 'game_id', game_id FROM game_seasons ANTI JOIN games USING (game_id)
    UNION ALL
    SELECT 'card_hands', 'card_id', card_id FROM card_hands ANTI JOIN cards USING (card_id)
    UNION ALL
    SELECT 'incoming_hands', 'card_id', card_id FROM incoming_hands ANTI JOIN cards USING (card_id)
    UNION ALL
    SELECT 'card_hands', 'event_id', event_id
    FROM card_hands ANTI JOIN viewer_events USING (event_id)
    UNION ALL
    SELECT 'incoming_hands', 'event_id', event_id
    FROM incoming_hands ANTI JOIN viewer_events USING (event_id)
    ANTI JOIN incoming_events USING (event_id)
) orphans(table_name, column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
