-- The length of each pause between sessions, in minutes.
SELECT user_id, game_id, season_id, break_at, gap_s / 60 AS gap_minutes FROM {{inactivity_breaks}}
