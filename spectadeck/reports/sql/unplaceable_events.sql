-- The events without a time, a season or a game.
SELECT event_id, timestamp_utc IS NOT NULL AS has_time, season_id IS NOT NULL AS has_season,
       game_id IS NOT NULL AS has_game
FROM viewer_events
WHERE NOT (has_time AND has_season AND has_game)
