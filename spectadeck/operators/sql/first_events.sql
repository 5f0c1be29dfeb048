-- Each viewer key's earliest time.
SELECT user_id, game_id, season_id, min(timestamp_utc) AS first_at FROM viewer_events GROUP BY ALL
