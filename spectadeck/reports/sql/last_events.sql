-- The last event id and the last time of each viewer key.
SELECT user_id, game_id, season_id, max(event_id) AS last_event_id, max(timestamp_utc) AS last_at
FROM viewer_events
GROUP BY ALL
