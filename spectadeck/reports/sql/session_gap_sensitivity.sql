-- Session counts and lengths per game under five idle thresholds.
WITH numbered AS (
    SELECT *, count(*) FILTER (pause_s >= gap_s) OVER (
                  PARTITION BY gap_s, season_id, game_id, user_id ORDER BY timestamp_utc, event_id
              ) AS run_no
    FROM (SELECT *, unnest([300, 900, 1800, 3600, 28800]) AS gap_s FROM {{session_events}})
)
SELECT gap_s, game_id, count(*) AS sessions, count(*) FILTER (size = 1) AS single_event_sessions,
       sum(length_s)::BIGINT AS total_seconds, max(length_s) AS longest_s
FROM (
    SELECT gap_s, game_id, count(*) AS size, max(epoch_s) - min(epoch_s) AS length_s
    FROM numbered GROUP BY gap_s, season_id, game_id, user_id, run_no
)
GROUP BY gap_s, game_id
