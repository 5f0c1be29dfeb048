-- One row per session, with its bounds also in whole epoch seconds.
SELECT season_id, game_id, user_id, session_no,
       min(timestamp_utc) AS session_start, max(timestamp_utc) AS session_end,
       min(epoch_s) AS start_s, max(epoch_s) AS end_s,
       max(epoch_s) - min(epoch_s) AS duration_s, count(*) AS event_count
FROM {{session_events}}
GROUP BY season_id, game_id, user_id, session_no
