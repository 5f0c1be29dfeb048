-- The times that a pause of 30 minutes or more follows.
SELECT DISTINCT season_id, game_id, user_id, timestamp_utc AS break_at, gap_s,
       timestamp_utc + to_seconds(gap_s) AS resume_at
FROM {{next_event_gap}}
WHERE gap_s >= 1800
