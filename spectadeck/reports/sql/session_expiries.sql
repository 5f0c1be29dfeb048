-- When each session had been idle for 30 minutes.
SELECT user_id, game_id, season_id, session_start, session_end + INTERVAL 30 MINUTES AS expired_at
FROM {{true_sessions}}
