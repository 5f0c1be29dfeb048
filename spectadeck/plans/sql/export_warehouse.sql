-- The events that survive an export and a load, with their surviving hand rows.
WITH moved_cards AS (
    SELECT card_id
    FROM cards c
    WHERE NOT regexp_matches(concat(game_name, season_name, card_type), '[\r\n]')
      AND (length(game_name) > 16 OR length(season_name) > 13
           OR length(card_type) > 36) IS NOT TRUE
      AND (season_id IS NULL OR game_id IS NULL OR EXISTS (
          FROM game_seasons s WHERE s.season_id = c.season_id AND s.game_id = c.game_id))
),
moved_hands AS (FROM card_hands SEMI JOIN moved_cards USING (card_id))
SELECT *, (SELECT count(*) FROM moved_hands h WHERE h.event_id = e.event_id) AS hand_rows
FROM viewer_events e
WHERE NOT regexp_matches(
          concat(message_type, hand_shuffled_card_ids, match_end_card_ids, reason), '[\r\n]')
  AND (length(message_type) > 19 OR length(hand_shuffled_card_ids) > 40
       OR length(match_end_card_ids) > 20 OR length(reason) > 12
       OR timestamp_utc < '0001-01-01' OR timestamp_utc >= '10000-01-01') IS NOT TRUE
  AND (season_id IS NULL OR game_id IS NULL
       OR EXISTS (FROM game_seasons s WHERE s.season_id = e.season_id AND s.game_id = e.game_id))
