-- Which event type follows which within sessions.
SELECT game_id, from_type, to_type, gap_s IS NULL AS ends_session, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY game_id, from_type) AS probability,
       avg(gap_s) AS avg_gap_s
FROM (
    SELECT game_id, message_type_id AS from_type, lead(message_type_id) OVER in_session AS to_type,
           lead(epoch_s) OVER in_session - epoch_s AS gap_s
    FROM {{session_events}}
    WINDOW in_session AS (
        PARTITION BY season_id, game_id, user_id, session_no ORDER BY timestamp_utc, event_id
    )
)
GROUP BY game_id, from_type, to_type, ends_session
