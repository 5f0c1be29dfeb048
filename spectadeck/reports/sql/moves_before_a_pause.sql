-- What viewers did last before each pause of 30 minutes or more.
SELECT user_id, game_id, season_id, timestamp_utc, message_type_id, gap_s
FROM {{next_event_gap}}
WHERE gap_s >= 1800
