-- The first event id and the first time of each season of each game.
SELECT season_id, game_id, min(event_id) AS first_event_id, min(timestamp_utc) AS first_at
FROM viewer_events
GROUP BY ALL
