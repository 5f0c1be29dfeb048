-- The event log sorted by season, game, viewer and time.
SELECT * FROM viewer_events ORDER BY season_id, game_id, user_id, timestamp_utc, event_id
