-- Each viewer key's longest and current run of successes.
WITH results AS (
    SELECT *, row_number() OVER (
                  PARTITION BY season_id, game_id, user_id ORDER BY timestamp_utc, event_id
              ) AS place,
           place - row_number() OVER (
               PARTITION BY season_id, game_id, user_id, message_type_id
               ORDER BY timestamp_utc, event_id
           ) AS run_no
    FROM {{timed_events}} WHERE message_type_id IN (2, 3)
),
runs AS (
    SELECT season_id, game_id, user_id, min(place) AS place,
           count(*) FILTER (message_type_id = 2) AS wins,
           min(timestamp_utc) FILTER (message_type_id = 2) AS began,
           max(timestamp_utc) FILTER (message_type_id = 2) AS ended
    FROM results GROUP BY season_id, game_id, user_id, message_type_id, run_no
)
SELECT season_id, game_id, user_id, max(wins) AS longest_streak,
       first(began ORDER BY wins DESC, place) AS streak_start,
       first(ended ORDER BY wins DESC, place) AS streak_end,
       last(wins ORDER BY place) AS current_streak
FROM runs
GROUP BY season_id, game_id, user_id
