-- Each key's first time, and its breaks.
SELECT user_id, game_id, season_id, break_at AS marker_at, gap_s, resume_at
FROM {{inactivity_breaks}}
UNION ALL
SELECT user_id, game_id, season_id, first_at, NULL, NULL FROM {{first_events}}
