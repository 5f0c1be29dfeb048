-- The published sessions; a key's last one and its null row are those that no marker ends.
SELECT user_id, game_id, season_id, session_start, session_end, duration_s,
       (session_start < max(session_start) OVER (PARTITION BY user_id, game_id, season_id))
           IS NOT TRUE AS is_open
FROM {{viewing_sessions}}
