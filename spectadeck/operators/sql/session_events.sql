-- The timed events, each with the number of its session within its viewer key.
SELECT *, count(*) FILTER (WHERE pause_s IS NULL OR pause_s >= 1800) OVER (
              PARTITION BY season_id, game_id, user_id ORDER BY timestamp_utc, event_id
          ) AS session_no
FROM (
    SELECT *, epoch_s - lag(epoch_s) OVER (
                  PARTITION BY season_id, game_id, user_id ORDER BY timestamp_utc, event_id
              ) AS pause_s
    FROM {{timed_events}}
)
