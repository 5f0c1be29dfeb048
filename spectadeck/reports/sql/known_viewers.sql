-- The distinct viewer keys of the stored log and the next delivery together.
SELECT user_id, game_id, season_id FROM viewer_events
UNION
SELECT user_id, game_id, season_id FROM incoming_events
