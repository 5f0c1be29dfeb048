-- Each event with its game, season, card and hand size.
SELECT e.event_id, e.user_id, e.message_type_id,
       DATE '1970-01-01' + floor(epoch(e.timestamp_utc) / 86400)::INTEGER AS event_date,
       g.name AS game_name, s.name AS season_name, e.card_id, c.card_type, c.card_level,
       (SELECT count(*) FROM card_hands h WHERE h.event_id = e.event_id) AS hand_size
FROM (
    SELECT *, CASE message_type_id WHEN 1 THEN selected_card_id WHEN 2 THEN succeeded_card_id
                                   WHEN 3 THEN failed_card_id END AS card_id
    FROM viewer_events
) e
LEFT JOIN games g ON g.game_id = e.game_id
LEFT JOIN game_seasons s ON s.season_id = e.season_id AND s.game_id = e.game_id
LEFT JOIN cards c ON c.card_id = e.card_id
