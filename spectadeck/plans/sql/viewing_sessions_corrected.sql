-- The sessions with their true bounds and length.
SELECT season_id, game_id, user_id, session_start, session_end, duration_s, event_count
FROM {{true_sessions}}
