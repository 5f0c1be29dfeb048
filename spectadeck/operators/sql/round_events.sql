-- Each round with every event of its key that is timed within its bounds.
SELECT r.*, e.event_id, e.message_type_id, e.timestamp_utc, e.selected_card_id
FROM {{round_spans}} r
JOIN viewer_events e USING (user_id, game_id, season_id)
WHERE e.timestamp_utc BETWEEN r.round_start AND r.round_end
