-- Each receipt once, with the first rule of a single row that it breaks.
SELECT DISTINCT *,
       CASE WHEN event_id IS NULL OR user_id IS NULL THEN 'null_required'
            WHEN length(message_type) > 19 OR length(hand_shuffled_card_ids) > 40
                 OR length(match_end_card_ids) > 20 OR length(reason) > 12 THEN 'too_long'
            WHEN season_id IS NOT NULL AND game_id IS NOT NULL AND NOT EXISTS (
                FROM game_seasons s WHERE s.season_id = r.season_id AND s.game_id = r.game_id
            ) THEN 'unknown_season' END AS fault
FROM incoming_events r
